WITH requests AS (
    SELECT regexp_extract(
        line_text,
        '^\[(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\] (\S+) - - \[[^\]]*\] "[^"]*" (\d{3}) ',
        ['stamp', 'client', 'status']
    ) AS found
    FROM (SELECT DISTINCT * FROM log_lines)
    WHERE try_cast(regexp_extract(file_path, '(^|/)http-server-(\d{4}-\d\d-\d\d)\.log$', 2) AS DATE) IS NOT NULL
)
SELECT try_strptime(found.stamp, '%Y-%m-%d %H:%M:%S')::DATE AS log_day,
       count(*) AS requests,
       count(DISTINCT found.client) AS clients,
       count(*) FILTER (found.status >= '400') AS failed_requests
FROM requests
WHERE log_day IS NOT NULL
GROUP BY ALL
