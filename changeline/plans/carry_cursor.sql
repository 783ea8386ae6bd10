-- The gate's cursor per connection: cutoff, accepted, stopped and next cutoff.
WITH RECURSIVE p AS (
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
), conns AS (
  SELECT feed_id, conn_id, row_number() OVER (PARTITION BY feed_id ORDER BY conn_id) AS k
  FROM (SELECT DISTINCT feed_id, conn_id FROM feed_lines)
), chain AS (
  SELECT n.feed_id, n.k, n.conn_id, r.c AS cutoff
  FROM conns n JOIN cut0 r USING (feed_id) WHERE n.k = 1
  UNION ALL
  SELECT n.feed_id, n.k, n.conn_id,
         (SELECT coalesce(arg_max(e.t_us, e.seq), ch.cutoff) FROM ev e
          WHERE e.feed_id = ch.feed_id AND e.conn_id = ch.conn_id
            AND e.seq < coalesce((SELECT min(e2.seq) FROM ev e2 WHERE e2.feed_id = ch.feed_id
                                  AND e2.conn_id = ch.conn_id AND e2.t_us < ch.cutoff), 9223372036854775807))
  FROM chain ch JOIN conns n ON n.feed_id = ch.feed_id AND n.k = ch.k + 1
), stops AS (
  SELECT ch.feed_id, ch.conn_id, ch.cutoff, min(e.seq) AS stop_seq
  FROM chain ch LEFT JOIN ev e ON e.feed_id = ch.feed_id AND e.conn_id = ch.conn_id AND e.t_us < ch.cutoff
  GROUP BY ALL
), marked AS (
  SELECT s.feed_id, s.conn_id, s.cutoff, s.stop_seq, e.seq, e.t_us, e.payload,
         e.seq IS NOT NULL AND (s.stop_seq IS NULL OR e.seq < s.stop_seq) AS acc
  FROM stops s LEFT JOIN ev e ON e.feed_id = s.feed_id AND e.conn_id = s.conn_id
), per_conn AS (
  SELECT feed_id, conn_id, cutoff, stop_seq,
         count(*) FILTER (WHERE acc) AS accepted,
         stop_seq IS NOT NULL AS stopped,
         coalesce(arg_max(t_us, seq) FILTER (WHERE acc), cutoff) AS next_cutoff,
         count(seq) AS valid_events,
         count(*) FILTER (WHERE seq >= stop_seq) AS dropped,
         count(*) FILTER (WHERE seq >= stop_seq AND t_us >= cutoff) AS fresh_dropped
  FROM marked GROUP BY feed_id, conn_id, cutoff, stop_seq
)
SELECT feed_id, conn_id, make_timestamp(cutoff) AS cutoff, accepted, stopped, make_timestamp(next_cutoff) AS next_cutoff
FROM per_conn
