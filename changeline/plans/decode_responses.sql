-- Validity, top-level kind and distinct top-level key count of every response body.
WITH r AS (
  SELECT doc_id, status, body, coalesce(json_valid(body), false) AS valid FROM api_responses
)
SELECT doc_id, status, valid,
       CASE WHEN valid THEN CASE json_type(body)
              WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
              WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END AS kind,
       CASE WHEN valid AND json_type(body) = 'OBJECT' THEN CAST(len(list_distinct(json_keys(body))) AS INTEGER) END AS keys
FROM r
