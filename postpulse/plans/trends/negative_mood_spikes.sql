WITH daily AS (
    SELECT subreddit, (created_at AT TIME ZONE 'UTC')::DATE AS post_day, count(*) AS posts,
           count(*) FILTER (emotion_label IN ('sadness', 'anger', 'fear')) AS negative
    FROM stored_posts
    WHERE subreddit IS NOT NULL AND emotion_label IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT d.*, coalesce(sum(b.posts), 0)::BIGINT AS baseline_posts, coalesce(sum(b.negative), 0) AS baseline_negative
    FROM daily d LEFT JOIN daily b ON b.subreddit = d.subreddit AND d.post_day - b.post_day BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT subreddit, post_day, posts, negative / posts AS negative_share, baseline_posts,
       baseline_negative / nullif(baseline_posts, 0) AS baseline_share,
       posts >= 5 AND baseline_posts >= 5
           AND 4 * (negative * baseline_posts - baseline_negative * posts) >= posts * baseline_posts AS is_spike
FROM compared
