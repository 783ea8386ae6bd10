-- Distinct events and comments per event day and page, each event taken from its first landing day.
WITH firsts AS (
  SELECT meta_id, arg_min({'title': title, 'title_url': title_url, 'comment': comment, 'timestamp': "timestamp"}, ts) AS r
  FROM landed_changes WHERE meta_id IS NOT NULL GROUP BY meta_id
), ev AS (
  SELECT meta_id, r.title AS title, r.title_url AS title_url, r.comment AS comment,
         CASE WHEN regexp_full_match(trim(r."timestamp"), '[+-]?[0-9]+(\.[0-9]*)?')
              THEN TRY_CAST(regexp_extract(trim(r."timestamp"), '^[+-]?[0-9]+') AS BIGINT) END AS secs
  FROM firsts
)
SELECT CAST(make_timestamp(secs * 1000000) AS DATE) AS event_day, title, title_url,
       count(*) AS events, count(DISTINCT comment) AS comments
FROM ev
WHERE secs BETWEEN -62135596800 AND 253402300799
GROUP BY ALL
