WITH first_sightings AS (
    SELECT subreddit, created_utc, epoch(date_trunc('second', ingest_ts AT TIME ZONE 'UTC')) - created_utc AS lag
    FROM submissions
    WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
)
SELECT subreddit,
       count(*) AS posts,
       list(lag ORDER BY lag)[(posts + 1) // 2] AS median_lag_sec,
       list(lag ORDER BY lag)[(95 * posts + 99) // 100] AS p95_lag_sec,
       max(lag) AS max_lag_sec,
       count(*) FILTER (lag > 900) AS late_posts
FROM first_sightings
WHERE isfinite(created_utc)
GROUP BY subreddit
