-- Message values delivered more than once, with copies, first and last time and days.
SELECT value, count(*) AS copies, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(DISTINCT CAST("timestamp" AS DATE)) AS days
FROM change_messages
WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value
HAVING count(*) >= 2
