SELECT seq, id, label IS NULL AS needs_prediction, reject_reason IS NULL AS is_loadable, reject_reason
FROM (
    SELECT seq, id, emotion_prediction.label,
           CASE WHEN id IS NULL THEN 'no_id'
                WHEN text IS NULL THEN 'no_text'
                WHEN emotion_prediction.label IS NULL THEN 'no_label'
                WHEN emotion_prediction.score IS NULL THEN 'no_score'
           END AS reject_reason
    FROM post_events
)
