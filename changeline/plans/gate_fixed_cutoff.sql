-- Each connection's live prefix under one fixed cutoff per feed.
WITH p AS (
  SELECT feed_id, conn_id, seq, substr(line, 7) AS payload
  FROM feed_lines WHERE starts_with(line, 'data: ')
), ev AS (
  SELECT feed_id, conn_id, seq, payload,
         CAST(CAST(json_extract_string(payload, '$.timestamp') AS DECIMAL(38, 6)) * 1000000 AS BIGINT) AS t_us
  FROM p
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
), cut0 AS (
  SELECT feed_id, epoch_us(started_at) - 60000000 AS c FROM feed_runs
)
, stops AS (
  SELECT ev.feed_id, conn_id, min(seq) AS stop_seq FROM ev JOIN cut0 USING (feed_id) WHERE t_us < c GROUP BY ALL
)
SELECT ev.feed_id, ev.conn_id, ev.seq, make_timestamp(t_us) AS event_time
FROM ev JOIN cut0 USING (feed_id) LEFT JOIN stops s ON s.feed_id = ev.feed_id AND s.conn_id = ev.conn_id
WHERE (s.stop_seq IS NULL OR ev.seq < s.stop_seq) AND t_us >= c
