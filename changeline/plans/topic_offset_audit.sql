-- Per topic partition: messages, offset range, gaps, time range and out-of-order appends.
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp",
         lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_time
  FROM change_messages
)
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS gaps,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(*) FILTER (WHERE "timestamp" < prev_time) AS out_of_order
FROM m
GROUP BY ALL
