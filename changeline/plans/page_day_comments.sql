-- Changes, distinct comments and distinct editors per processing day and page.
SELECT ts, title, title_url, count(*) AS changes,
       count(DISTINCT comment) AS distinct_comments,
       count(DISTINCT "user") AS distinct_users
FROM landed_changes
GROUP BY ALL
