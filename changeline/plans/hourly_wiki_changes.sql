-- Changes and bot-flagged changes per wiki and UTC event hour.
WITH src AS (
  SELECT wiki, bot,
         CASE WHEN regexp_full_match(trim("timestamp"), '[+-]?[0-9]+(\.[0-9]*)?')
              THEN TRY_CAST(regexp_extract(trim("timestamp"), '^[+-]?[0-9]+') AS BIGINT) END AS secs
  FROM landed_changes
)
SELECT wiki,
       CASE WHEN secs BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp((secs // 3600) * 3600 * 1000000) END AS hour,
       count(*) AS changes,
       count(*) FILTER (WHERE bot IS DISTINCT FROM 'false') AS bot_changes
FROM src
GROUP BY ALL
