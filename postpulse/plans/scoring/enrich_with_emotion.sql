SELECT seq, scores.* EXCLUDE (text)
FROM post_events LEFT JOIN {{word_list_scores}} scores ON scores.text = post_events.text
