SELECT file_path,
       size_bytes,
       count(line_no) AS lines_read,
       coalesce(max(line_no), 0) - lines_read AS lines_missing,
       CASE WHEN size_bytes IS NULL THEN 'unlisted'
            WHEN NOT regexp_matches(lower(file_path), '[.](jsonl|json|txt)$') THEN 'stray'
            WHEN lines_read = 0 AND size_bytes = 0 THEN 'empty'
            WHEN lines_read = 0 THEN 'unread'
            WHEN lines_missing > 0 THEN 'incomplete'
            ELSE 'ok'
       END AS status
FROM archive_files FULL JOIN archive_lines USING (file_path)
GROUP BY file_path, size_bytes
