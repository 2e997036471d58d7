SELECT p.emotion_label AS old_label,
       scores.emotion_label AS new_label,
       count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY p.emotion_label) AS share_of_old,
       avg(scores.emotion_score) AS mean_new_score
FROM stored_posts p JOIN {{word_list_scores}} scores USING (text)
GROUP BY 1, 2
