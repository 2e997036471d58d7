-- The distinct lines of the collector logs, each with the time at which it was written.
SELECT DISTINCT file_path, line_no, line_text,
       try_strptime(
           regexp_extract(line_text, '^\[(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\]', 1), '%Y-%m-%d %H:%M:%S'
       ) AS stamp,
       contains(line_text, 'Starting collector (Attempt') AS starts
FROM log_lines
WHERE try_cast(regexp_extract(file_path, '(^|/)collector-(\d{4}-\d\d-\d\d)\.log$', 2) AS DATE) IS NOT NULL
