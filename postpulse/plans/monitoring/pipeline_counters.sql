WITH days AS (
    SELECT (ingest_ts AT TIME ZONE 'UTC')::DATE AS ingest_day,
           count(DISTINCT run_id) AS runs,
           count(*) AS events_processed,
           count(*) FILTER (deduplicated) AS events_deduplicated,
           count(*) FILTER (errored) AS errors
    FROM (SELECT DISTINCT * FROM run_outcomes)
    GROUP BY ALL
)
SELECT *, round_even(10000 * events_deduplicated / events_processed, 0) / 100 AS dedup_ratio_pct FROM days
