WITH predictions AS (
    SELECT seq, label, score,
           [raw_scores.joy, raw_scores.sadness, raw_scores.anger,
            raw_scores.fear, raw_scores.love, raw_scores.unknown] AS scores,
           list_position(['joy', 'sadness', 'anger', 'fear', 'love', 'unknown'], label) AS own
    FROM (SELECT seq, emotion_prediction.* FROM post_events)
    WHERE label IS NOT NULL
)
SELECT seq,
       CASE WHEN own IS NULL THEN 'bad_label'
            WHEN score IS NULL OR score NOT BETWEEN 0 AND 1 THEN 'bad_score'
            WHEN len([s FOR s IN scores IF s BETWEEN 0 AND 1]) < 6 OR abs(list_sum(scores) - 1) > 0.01
                THEN 'bad_raw_scores'
            WHEN list_max(scores) > scores[own] THEN 'not_top'
            WHEN abs(score - scores[own]) > 0.000001 THEN 'score_mismatch'
            ELSE 'ok'
       END AS finding,
       if(finding = 'ok', list_sort(scores)[6] - list_sort(scores)[5], NULL) AS margin
FROM predictions
