-- Edits and bytes added and removed by page and processing day, each event counted once.
WITH texts AS (
  SELECT *, TRY_CAST(decode(value) AS VARCHAR) AS txt FROM change_messages WHERE octet_length(value) > 0
), docs AS (
  SELECT "timestamp", topic, "partition", "offset", CASE WHEN json_valid(txt) THEN txt::JSON END AS doc FROM texts
), edits AS (
  SELECT "timestamp", topic, "partition", "offset",
         doc->>'$.meta.id' AS event,
         CASE WHEN json_type(doc, '$.wiki') = 'VARCHAR' THEN doc->>'$.wiki' END AS wiki,
         CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN doc->>'$.title' END AS title,
         CASE WHEN regexp_full_match(doc->>'$.length.new', '[0-9]{1,18}') THEN CAST(doc->>'$.length.new' AS BIGINT) END AS new,
         CASE WHEN regexp_full_match(doc->>'$.length.old', '[0-9]{1,18}') THEN CAST(doc->>'$.length.old' AS BIGINT) END AS old
  FROM docs
), ranked AS (
  SELECT *, new - coalesce(old, 0) AS change,
         row_number() OVER (PARTITION BY event ORDER BY "timestamp", topic, "partition", "offset") AS place
  FROM edits
  WHERE new IS NOT NULL
)
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, wiki, title, count(*) AS edits,
       TRY_CAST(sum(greatest(change, 0)) AS BIGINT) AS bytes_added, TRY_CAST(sum(greatest(-change, 0)) AS BIGINT) AS bytes_removed
FROM ranked
WHERE event IS NULL OR place = 1
GROUP BY ALL
