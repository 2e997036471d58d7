SELECT date_trunc('hour', event_ts AT TIME ZONE 'UTC') AS window_start,
       meta.subreddit,
       emotion_prediction.label AS emotion_label,
       count(*) AS event_count,
       sum(coalesce(engagement.score, 0))::BIGINT AS total_score
FROM post_events
WHERE event_ts IS NOT NULL AND emotion_prediction.label IS NOT NULL
GROUP BY ALL
