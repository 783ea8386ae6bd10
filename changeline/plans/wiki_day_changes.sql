-- Changes, bot-flagged changes, distinct pages and users per processing day and wiki.
SELECT ts, wiki, count(*) AS changes,
       count(*) FILTER (WHERE bot IS DISTINCT FROM 'false') AS bot_changes,
       count(DISTINCT title) AS distinct_pages,
       count(DISTINCT "user") AS distinct_users
FROM landed_changes
GROUP BY ALL
