SELECT file_path, start_line,
       min(stamp) AS started_at,
       max(stamp) AS ended_at,
       count(*) FILTER (contains(line_text, '[METRICS]')) AS polls,
       CASE WHEN bool_or(contains(line_text, 'Error running collector')) THEN 'error'
            WHEN bool_or(contains(line_text, 'Collector exited normally')) THEN 'exited'
            ELSE 'open'
       END AS ending
FROM (
    SELECT *, max(if(starts, line_no, NULL)) OVER (PARTITION BY file_path ORDER BY line_no) AS start_line
    FROM {{collector_lines}}
)
WHERE start_line IS NOT NULL
GROUP BY file_path, start_line
