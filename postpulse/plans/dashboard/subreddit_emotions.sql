SELECT subreddit,
       count(*) AS posts,
       count(*) FILTER (emotion_label = 'joy') AS joy,
       count(*) FILTER (emotion_label = 'anger') AS anger,
       count(*) FILTER (emotion_label = 'sadness') AS sadness,
       count(*) FILTER (emotion_label = 'fear') AS fear,
       count(*) FILTER (emotion_label = 'love') AS love
FROM stored_posts
GROUP BY subreddit
