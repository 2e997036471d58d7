SELECT subreddit, emotion_label,
       count(*) AS posts,
       avg(engagement_score) AS mean_score,
       median(engagement_score::DOUBLE) AS median_score,
       avg(num_comments) AS mean_comments,
       avg(engagement_score) / nullif(max(subreddit_mean), 0) AS score_lift
FROM (SELECT *, avg(engagement_score) OVER (PARTITION BY subreddit) AS subreddit_mean FROM stored_posts)
GROUP BY subreddit, emotion_label
