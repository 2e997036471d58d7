SELECT row_number() OVER (ORDER BY count(*) DESC, min(n))::INT AS place,
       emotion_label,
       count(*) AS posts,
       count(*) / sum(count(*)) OVER () AS share,
       avg(emotion_score) FILTER (isfinite(emotion_score)) AS mean_score
FROM (SELECT *, row_number() OVER (ORDER BY created_at DESC, post_id) AS n FROM stored_posts)
GROUP BY emotion_label
