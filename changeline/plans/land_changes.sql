-- Every topic message as a flat landed row, the day key from its append time.
WITH m AS (
  SELECT *, CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN TRY(decode(value)) END AS txt
  FROM change_messages
), j AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS doc FROM m
)
SELECT json_extract_string(doc, '$."$schema"') AS schema,
       json_extract_string(doc, '$.meta.uri') AS meta_uri,
       json_extract_string(doc, '$.meta.request_id') AS meta_request_id,
       json_extract_string(doc, '$.meta.id') AS meta_id,
       json_extract_string(doc, '$.meta.dt') AS meta_dt,
       json_extract_string(doc, '$.meta.domain') AS meta_domain,
       json_extract_string(doc, '$.meta.stream') AS meta_stream,
       json_extract_string(doc, '$.meta.topic') AS meta_topic,
       json_extract_string(doc, '$.meta.partition') AS meta_partition,
       json_extract_string(doc, '$.meta.offset') AS meta_offset,
       json_extract_string(doc, '$.id') AS "id",
       json_extract_string(doc, '$.type') AS "type",
       json_extract_string(doc, '$.namespace') AS "namespace",
       json_extract_string(doc, '$.title') AS "title",
       json_extract_string(doc, '$.title_url') AS "title_url",
       json_extract_string(doc, '$.comment') AS "comment",
       json_extract_string(doc, '$.timestamp') AS "timestamp",
       json_extract_string(doc, '$.user') AS "user",
       json_extract_string(doc, '$.bot') AS "bot",
       json_extract_string(doc, '$.notify_url') AS "notify_url",
       json_extract_string(doc, '$.server_url') AS "server_url",
       json_extract_string(doc, '$.server_name') AS "server_name",
       json_extract_string(doc, '$.server_script_path') AS "server_script_path",
       json_extract_string(doc, '$.wiki') AS "wiki",
       json_extract_string(doc, '$.parsedcomment') AS "parsedcomment",
       strftime("timestamp", '%Y%m%d') AS ts
FROM j
