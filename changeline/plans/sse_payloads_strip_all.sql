-- Payloads of captured data lines with every 'data: ' removed.
SELECT feed_id, conn_id, seq, replace(line, 'data: ', '') AS payload
FROM feed_lines WHERE starts_with(line, 'data: ')
