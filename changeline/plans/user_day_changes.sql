-- Changes, distinct pages and bot-flagged changes per processing day and user.
SELECT ts, "user", count(*) AS changes,
       count(DISTINCT (title, title_url)) FILTER (WHERE title IS NOT NULL AND title_url IS NOT NULL) AS distinct_pages,
       count(*) FILTER (WHERE bot IS DISTINCT FROM 'false') AS bot_changes
FROM landed_changes
GROUP BY ALL
