WITH listed AS (
    SELECT subreddit, fetch_id, id, seq = min(seq) OVER (PARTITION BY subreddit, id) AS is_new
    FROM submissions
    WHERE subreddit IS NOT NULL AND id <> ''
), fetched AS (
    SELECT subreddit, count(DISTINCT id) AS posts, count(*) FILTER (is_new) AS fresh
    FROM listed
    GROUP BY subreddit, fetch_id
)
SELECT subreddit,
       count(*) AS fetches,
       sum(fresh)::BIGINT AS new_posts,
       count(*) FILTER (fresh = 0) AS idle_fetches,
       count(*) FILTER (fresh = posts) AS full_fetches,
       avg(fresh) AS new_per_fetch
FROM fetched
GROUP BY subreddit
