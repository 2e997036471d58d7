SELECT kind, seen_key, count(DISTINCT cache_id) AS caches
FROM (
    SELECT 'id' AS kind, unnest(ids) AS seen_key, cache_id FROM dedup_caches
    UNION ALL
    SELECT 'hash', unnest(hashes), cache_id FROM dedup_caches
)
WHERE seen_key <> ''
GROUP BY ALL
