WITH later AS (
    SELECT s.* FROM submissions s JOIN stored_posts p ON s.id = p.post_id AND s.id <> '' AND s.ingest_ts > p.created_at
), polled AS (
    SELECT id AS post_id,
           last(score ORDER BY ingest_ts, seq) FILTER (score IS NOT NULL) AS score,
           last(num_comments ORDER BY ingest_ts, seq) FILTER (num_comments IS NOT NULL) AS comments
    FROM later
    GROUP BY id
)
SELECT post_id,
       coalesce(score, p.engagement_score) AS engagement_score,
       coalesce(comments, p.num_comments) AS num_comments,
       coalesce(score, p.engagement_score) IS DISTINCT FROM p.engagement_score
           OR coalesce(comments, p.num_comments) IS DISTINCT FROM p.num_comments AS changed
FROM stored_posts p LEFT JOIN polled USING (post_id)
