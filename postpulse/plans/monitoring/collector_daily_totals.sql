WITH lines AS (
    SELECT *,
           sum(starts::INT) OVER (PARTITION BY file_path ORDER BY line_no) AS starts_so_far,
           regexp_extract(
               line_text,
               '^.{21} \[INFO\] \[METRICS\] Processed: (\d{1,9}) \| Deduped: (\d{1,9}) \([\d.]+%\) '
                   || '\| Errors: (\d{1,9}) \|',
               ['p', 'd', 'e']
           ) AS found
    FROM {{collector_lines}}
), readings AS (
    SELECT *, found.p::BIGINT AS p, found.d::BIGINT AS d, found.e::BIGINT AS e
    FROM lines
    WHERE stamp IS NOT NULL AND found.p <> ''
), steps AS (
    SELECT stamp, p, d, e, p - lag(p) OVER log AS dp, d - lag(d) OVER log AS dd, e - lag(e) OVER log AS de,
           starts_so_far - starts::INT = lag(starts_so_far) OVER log AND least(dp, dd, de) >= 0 AS continues
    FROM readings
    WINDOW log AS (PARTITION BY file_path ORDER BY line_no)
)
SELECT stamp::DATE AS log_day,
       count(*) AS readings,
       sum(if(continues, dp, p))::BIGINT AS processed,
       sum(if(continues, dd, d))::BIGINT AS deduped,
       sum(if(continues, de, e))::BIGINT AS errors
FROM steps
GROUP BY ALL
