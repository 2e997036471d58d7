WITH classes AS (
    SELECT unnest(['joy', 'sadness', 'anger', 'fear', 'love', 'unknown']) AS label
), labelled AS (
    SELECT (ingest_ts AT TIME ZONE 'UTC')::DATE AS day, label, if(score BETWEEN 0 AND 1, score, NULL) AS score
    FROM (SELECT ingest_ts, emotion_prediction.* FROM post_events) JOIN classes USING (label)
), spread AS (
    SELECT day + ahead::INT AS ingest_day, ahead = 0 AS today, label, score FROM labelled, range(8) days (ahead)
), per_class AS (
    SELECT ingest_day,
           count(*) FILTER (today) AS predictions,
           count(*) FILTER (NOT today) AS baseline_predictions,
           abs(avg((s.label = c.label)::INT) FILTER (today) - avg((s.label = c.label)::INT) FILTER (NOT today)) AS gap,
           avg(score) FILTER (today) AS mean_score,
           avg(score) FILTER (NOT today) AS baseline_mean_score
    FROM spread s, classes c
    GROUP BY ingest_day, c.label
)
SELECT ingest_day, predictions, baseline_predictions, sum(gap) / 2 AS drift,
       max(mean_score) AS mean_score, max(baseline_mean_score) AS baseline_mean_score
FROM per_class
WHERE predictions > 0
GROUP BY ALL
