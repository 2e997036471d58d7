WITH numbered AS (
    SELECT 'desc' AS sort_order, row_number() OVER (ORDER BY created_at DESC, post_id) AS n, * FROM stored_posts
    UNION ALL
    SELECT 'asc', row_number() OVER (ORDER BY created_at, post_id), * FROM stored_posts
), shown AS (
    SELECT * FROM numbered WHERE n <= 500
), sort_orders AS (
    SELECT unnest(['desc', 'asc']) AS sort_order
), emotions AS (
    SELECT sort_order, row_number() OVER (PARTITION BY sort_order ORDER BY count(*) DESC, min(n)) AS place,
           emotion_label AS name, count(*) AS amount
    FROM shown
    GROUP BY sort_order, emotion_label
), subreddits AS (
    SELECT sort_order, row_number() OVER (PARTITION BY sort_order ORDER BY count(*) DESC, min(n)) AS place,
           subreddit AS name, count(*) AS amount,
           count(*) FILTER (emotion_label = 'joy') AS joy,
           count(*) FILTER (emotion_label = 'anger') AS anger,
           count(*) FILTER (emotion_label = 'sadness') AS sadness,
           count(*) FILTER (emotion_label = 'fear') AS fear,
           count(*) FILTER (emotion_label = 'love') AS love
    FROM shown
    GROUP BY sort_order, subreddit
), panels AS (
    SELECT sort_order, 'total' AS panel, 1 AS place, count(n) AS amount
    FROM sort_orders LEFT JOIN shown USING (sort_order) GROUP BY sort_order
    UNION ALL BY NAME
    SELECT sort_order, 'active' AS panel, 1 AS place, count(amount) AS amount
    FROM sort_orders LEFT JOIN subreddits USING (sort_order) GROUP BY sort_order
    UNION ALL BY NAME
    SELECT sort_order, 'dominant' AS panel, 1 AS place, if(amount IS NULL, 'N/A', name) AS name
    FROM sort_orders LEFT JOIN (SELECT * FROM emotions WHERE place = 1) USING (sort_order)
    UNION ALL BY NAME
    SELECT 'emotion' AS panel, * FROM emotions
    UNION ALL BY NAME
    SELECT 'subreddit' AS panel, * FROM subreddits WHERE place <= 8
    UNION ALL BY NAME
    SELECT sort_order, 'feed' AS panel, n AS place, post_id AS name FROM shown WHERE n <= 10
)
SELECT sort_order, panel, place::INT AS place, name, amount, joy, anger, sadness, fear, love FROM panels
