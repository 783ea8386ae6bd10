-- Data-quality counts of each landed processing day.
WITH flagged AS (
  SELECT *,
         (schema IS NULL AND meta_uri IS NULL AND meta_request_id IS NULL AND meta_id IS NULL
          AND meta_dt IS NULL AND meta_domain IS NULL AND meta_stream IS NULL AND meta_topic IS NULL
          AND meta_partition IS NULL AND meta_offset IS NULL AND id IS NULL AND type IS NULL
          AND namespace IS NULL AND title IS NULL AND title_url IS NULL AND comment IS NULL
          AND "timestamp" IS NULL AND "user" IS NULL AND bot IS NULL AND notify_url IS NULL
          AND server_url IS NULL AND server_name IS NULL AND server_script_path IS NULL
          AND wiki IS NULL AND parsedcomment IS NULL) AS empty_row,
         CASE WHEN regexp_full_match(trim("timestamp"), '[+-]?[0-9]+(\.[0-9]*)?')
              THEN TRY_CAST(regexp_extract(trim("timestamp"), '^[+-]?[0-9]+') AS BIGINT) END AS secs
  FROM landed_changes
), per_day AS (
  SELECT ts, count(*) AS "rows",
         count(*) FILTER (WHERE empty_row) AS empty_rows,
         count(*) FILTER (WHERE NOT empty_row AND meta_id IS NULL) AS no_meta,
         count(*) FILTER (WHERE NOT empty_row AND (secs IS NULL OR secs NOT BETWEEN -62135596800 AND 253402300799)) AS bad_time,
         count(*) FILTER (WHERE NOT empty_row AND (bot IS NULL OR bot NOT IN ('true', 'false'))) AS odd_bot
  FROM flagged GROUP BY ts
), distinct_rows AS (
  SELECT ts, count(*) AS n FROM (SELECT DISTINCT * FROM landed_changes) GROUP BY ts
)
SELECT p.ts, p."rows", p.empty_rows, p.no_meta, p.bad_time, p.odd_bot, p."rows" - d.n AS repeats
FROM per_day p JOIN distinct_rows d USING (ts)
