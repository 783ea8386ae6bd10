-- Payloads whose event time cannot be read, with the reason.
WITH p AS (
  SELECT feed_id, conn_id, seq, substr(line, 7) AS payload
  FROM feed_lines WHERE starts_with(line, 'data: ')
), r AS (
  SELECT *, CASE WHEN NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'bad_json'
                 WHEN json_type(payload, '$.timestamp') IS NULL OR json_type(payload, '$.timestamp') = 'NULL' THEN 'no_timestamp'
                 WHEN json_type(payload, '$.timestamp') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN 'bad_timestamp'
            END AS reason
  FROM p
)
SELECT feed_id, conn_id, seq, reason, payload FROM r WHERE reason IS NOT NULL
