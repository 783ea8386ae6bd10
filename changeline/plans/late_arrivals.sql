-- Rows per processing day and event day, and the days between them.
WITH src AS (
  SELECT ts,
         CASE WHEN regexp_full_match(trim("timestamp"), '[+-]?[0-9]+(\.[0-9]*)?')
              THEN TRY_CAST(regexp_extract(trim("timestamp"), '^[+-]?[0-9]+') AS BIGINT) END AS secs
  FROM landed_changes
), dated AS (
  SELECT ts, CASE WHEN secs BETWEEN -62135596800 AND 253402300799
                  THEN CAST(make_timestamp(secs * 1000000) AS DATE) END AS event_day
  FROM src
)
SELECT ts, event_day, count(*) AS "rows",
       CAST(CAST(strptime(ts, '%Y%m%d') AS DATE) - event_day AS INTEGER) AS days_late
FROM dated
GROUP BY ALL
