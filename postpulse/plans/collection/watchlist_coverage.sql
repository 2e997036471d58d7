SELECT lower(subreddit) AS subreddit,
       count(DISTINCT config_name) AS listed_in,
       count(DISTINCT config_name) FILTER (is_enabled) AS enabled_in,
       count(seq) AS sightings,
       max(ingest_ts) AS last_fetch,
       CASE WHEN enabled_in > 0 AND sightings > 0 THEN 'collected'
            WHEN enabled_in > 0 THEN 'silent'
            WHEN listed_in > 0 THEN 'disabled'
            ELSE 'unlisted'
       END AS status
FROM (FROM watchlist UNION ALL BY NAME FROM submissions)
WHERE subreddit IS NOT NULL
GROUP BY 1
