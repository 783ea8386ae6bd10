-- Each payload's event time: its top-level numeric timestamp, null when unreadable.
WITH p AS (
  SELECT feed_id, conn_id, seq, substr(line, 7) AS payload
  FROM feed_lines WHERE starts_with(line, 'data: ')
), t AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                  AND json_type(payload, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
             THEN CAST(CAST(json_extract_string(payload, '$.timestamp') AS DECIMAL(38, 6)) * 1000000 AS BIGINT) END AS us
  FROM p
)
SELECT feed_id, conn_id, seq, make_timestamp(us) AS event_time, us IS NOT NULL AS valid FROM t
