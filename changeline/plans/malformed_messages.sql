-- Topic messages whose value is not a JSON object, with the problem.
WITH m AS (
  SELECT topic, "partition", "offset", value,
         TRY_CAST(decode(value) AS VARCHAR) AS txt
  FROM change_messages
)
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'null'
            WHEN octet_length(value) = 0 THEN 'empty'
            WHEN txt IS NULL OR NOT json_valid(txt) THEN 'invalid_json'
            ELSE 'not_object' END AS problem
FROM m
WHERE value IS NULL OR octet_length(value) = 0 OR txt IS NULL OR NOT json_valid(txt)
   OR json_type(txt::JSON) <> 'OBJECT'
