WITH calls AS (
    SELECT date_trunc('hour', ingest_ts AT TIME ZONE 'UTC') AS hour, emotion_prediction.error FROM post_events
), bad_hours AS (
    SELECT hour, hour - to_hours(row_number() OVER (ORDER BY hour)) AS outage
    FROM calls
    GROUP BY hour
    HAVING 2 * count(error) >= count(*)
), during AS (
    SELECT *, count(error) OVER (PARTITION BY outage, error) AS times FROM calls JOIN bad_hours USING (hour)
)
SELECT min(hour) AS outage_start, max(hour) + INTERVAL 1 HOUR AS outage_end,
       count(*) AS event_count, count(error) AS failures, first(error ORDER BY times DESC, error) AS top_error
FROM during
GROUP BY outage
