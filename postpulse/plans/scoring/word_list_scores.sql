-- The word-list scorer's answer for every text of the events and of the posts.
WITH texts AS (
    SELECT text FROM post_events UNION SELECT text FROM stored_posts
), hits AS (
    SELECT text, emotion
    FROM (SELECT text, unnest(string_split(text, ' ')) AS word FROM texts)
    JOIN (SELECT DISTINCT word, emotion FROM emotion_lexicon) USING (word)
    WHERE word <> '' AND emotion IN ('joy', 'sadness', 'anger', 'fear', 'love')
), shares AS (
    SELECT text,
           avg(if(emotion = 'joy', 1, 0)) AS p_joy,
           avg(if(emotion = 'sadness', 1, 0)) AS p_sadness,
           avg(if(emotion = 'anger', 1, 0)) AS p_anger,
           avg(if(emotion = 'fear', 1, 0)) AS p_fear,
           avg(if(emotion = 'love', 1, 0)) AS p_love,
           avg(if(emotion IS NULL, 1, 0)) AS p_unknown
    FROM texts LEFT JOIN hits USING (text)
    GROUP BY text
)
SELECT CASE greatest(p_joy, p_sadness, p_anger, p_fear, p_love, p_unknown)
           WHEN p_joy THEN 'joy' WHEN p_sadness THEN 'sadness' WHEN p_anger THEN 'anger'
           WHEN p_fear THEN 'fear' WHEN p_love THEN 'love' ELSE 'unknown'
       END AS emotion_label,
       greatest(p_joy, p_sadness, p_anger, p_fear, p_love, p_unknown) AS emotion_score,
       *
FROM shares
