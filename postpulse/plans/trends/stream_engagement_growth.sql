SELECT id,
       count(*) AS sightings,
       min(ingest_ts) AS first_seen,
       max(ingest_ts) AS last_seen,
       first(score ORDER BY ingest_ts, seq) AS first_score,
       last(score ORDER BY ingest_ts, seq) AS last_score,
       max(score) AS peak_score,
       (last_score::HUGEINT - first_score) / nullif((epoch_us(last_seen) - epoch_us(first_seen)) / 3600e6, 0)
           AS score_per_hour
FROM submissions
WHERE id <> '' AND score IS NOT NULL
GROUP BY id
