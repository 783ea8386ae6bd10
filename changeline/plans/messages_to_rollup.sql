-- Day 20260303's rollup computed straight from the topic's messages of that day.
WITH m AS (
  SELECT *, CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN TRY(decode(value)) END AS txt
  FROM change_messages WHERE strftime("timestamp", '%Y%m%d') = '20260303'
), j AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS doc FROM m
), f AS (
  SELECT json_extract_string(doc, '$.title') AS title, json_extract_string(doc, '$.title_url') AS title_url,
         json_extract_string(doc, '$.comment') AS comment, json_extract_string(doc, '$.bot') AS bot,
         json_extract_string(doc, '$.timestamp') AS t
  FROM j
), s AS (
  SELECT *, CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+(\.[0-9]*)?')
                 THEN TRY_CAST(regexp_extract(trim(t), '^[+-]?[0-9]+') AS BIGINT) END AS secs
  FROM f
)
SELECT title, title_url,
       CASE WHEN secs BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(secs * 1000000) END AS formatted_timestamp,
       CASE WHEN bot = 'false' THEN '0' ELSE '1' END AS is_bot,
       CAST(count(DISTINCT comment) AS INTEGER) AS count_comments,
       TIMESTAMP '2026-03-03 00:00:00' AS ts
FROM s GROUP BY ALL
