WITH posts AS (
    SELECT DISTINCT seq, run_id, epoch_us(ingest_ts) AS micros FROM run_outcomes
)
SELECT p.seq, p.run_id,
       count(*) AS window_events,
       coalesce(60 * count(*) / nullif((p.micros - min(w.micros)) / 1e6, 0), 0) AS rate_per_min
FROM posts p JOIN posts w ON w.run_id = p.run_id AND w.micros BETWEEN p.micros - 60000000 AND p.micros
WHERE w.micros < p.micros OR w.seq <= p.seq
GROUP BY p.seq, p.run_id, p.micros
