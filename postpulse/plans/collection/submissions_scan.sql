SELECT *
FROM submissions
WHERE lower(subreddit) IN (SELECT lower(subreddit) FROM watchlist WHERE is_enabled)
