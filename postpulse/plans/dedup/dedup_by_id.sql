SELECT seq, id, text, count(*) OVER (PARTITION BY id) AS copies
FROM post_events
WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
UNION ALL
SELECT seq, id, text, 1 FROM post_events WHERE coalesce(id, '') = ''
