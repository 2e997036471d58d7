SELECT subreddit, emotion_label,
       row_number() OVER (
           PARTITION BY subreddit, emotion_label ORDER BY engagement_score DESC, num_comments DESC, post_id
       )::INT AS place,
       post_id, text, engagement_score, num_comments
FROM (
    SELECT * REPLACE (coalesce(engagement_score, 0) AS engagement_score, coalesce(num_comments, 0) AS num_comments)
    FROM stored_posts
)
WHERE subreddit IS NOT NULL AND emotion_label IS NOT NULL
QUALIFY place <= 3
