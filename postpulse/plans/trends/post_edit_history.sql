WITH polled AS (
    SELECT id, ingest_ts, seq, title, coalesce(selftext, '') AS selftext
    FROM submissions
    WHERE id <> '' AND title IS NOT NULL
), compared AS (
    SELECT *, [title, selftext] IS DISTINCT FROM lag([title, selftext]) OVER post AS begins
    FROM polled
    WINDOW post AS (PARTITION BY id ORDER BY ingest_ts, seq)
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY id ORDER BY ingest_ts, seq)::INT AS version_no FROM compared
)
SELECT id, version_no, title, selftext,
       min(ingest_ts) AS valid_from,
       lead(min(ingest_ts)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
       count(*) AS sightings
FROM numbered
GROUP BY id, version_no, title, selftext
