-- Payloads of captured data lines, the leading 'data: ' removed.
SELECT feed_id, conn_id, seq, substr(line, 7) AS payload
FROM feed_lines WHERE starts_with(line, 'data: ')
