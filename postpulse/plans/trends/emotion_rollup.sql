SELECT ['swe', 'sw', 'se', 's', 'we', 'w', 'e', 'all'][grouping(subreddit, week_start, emotion_label) + 1] AS grain,
       subreddit, week_start, emotion_label,
       count(*) AS posts,
       sum(coalesce(engagement_score, 0))::BIGINT AS total_score,
       sum(coalesce(num_comments, 0))::BIGINT AS total_comments
FROM (SELECT *, date_trunc('week', created_at AT TIME ZONE 'UTC')::DATE AS week_start FROM stored_posts)
GROUP BY CUBE (subreddit, week_start, emotion_label)
HAVING count(*) > 0
