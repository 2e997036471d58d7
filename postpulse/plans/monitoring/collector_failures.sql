SELECT stamp::DATE AS log_day,
       if(found.cause = 'Error running collector', 'crash', 'scoring') AS kind,
       found.message,
       count(*) AS failures,
       count(DISTINCT file_path) AS log_files,
       min(stamp) AS first_at,
       max(stamp) AS last_at
FROM (
    SELECT *, regexp_extract(
        line_text, '(?s)(Error running collector|Emotion prediction failed): (.*)', ['cause', 'message']
    ) AS found
    FROM {{collector_lines}}
)
WHERE stamp IS NOT NULL AND found.message <> ''
GROUP BY ALL
