-- Messages, distinct event ids and unparsed messages per processing day of the topic.
WITH m AS (
  SELECT *, CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN TRY(decode(value)) END AS txt
  FROM change_messages
), j AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS doc FROM m
)
SELECT strftime("timestamp", '%Y%m%d') AS ts, count(*) AS messages,
       count(DISTINCT json_extract_string(doc, '$.meta.id')) AS events,
       count(*) FILTER (WHERE doc IS NULL) AS unparsed
FROM j GROUP BY 1
