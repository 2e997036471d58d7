WITH classes AS (
    SELECT unnest(['joy', 'sadness', 'anger', 'fear', 'love', 'unknown']) AS emotion_label
), counted AS (
    SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, emotion_label AS label
    FROM stored_posts JOIN classes USING (emotion_label)
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS post_day FROM counted
)
SELECT post_day, emotion_label,
       count(*) FILTER (day = post_day AND label = emotion_label) AS posts,
       posts / nullif(count(*) FILTER (day = post_day), 0) AS share,
       count(*) FILTER (label = emotion_label) AS posts_7d,
       posts_7d / nullif(count(day), 0) AS share_7d
FROM calendar CROSS JOIN classes LEFT JOIN counted ON day BETWEEN post_day - 6 AND post_day
GROUP BY post_day, emotion_label
