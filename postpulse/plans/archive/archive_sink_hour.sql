SELECT seq,
       strftime(ingest_ts AT TIME ZONE 'UTC', '%Y/%m/%d/%H') AS folder,
       id, text, raw_text, event_ts, meta.subreddit, engagement.score, engagement.num_comments,
       emotion_prediction.label AS emotion_label,
       emotion_prediction.score AS emotion_score,
       emotion_prediction.error AS emotion_error
FROM post_events
