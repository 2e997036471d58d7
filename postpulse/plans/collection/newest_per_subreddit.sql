WITH latest AS (
    SELECT *
    FROM submissions
    WHERE subreddit IS NOT NULL AND id <> ''
    QUALIFY row_number() OVER (PARTITION BY subreddit, id ORDER BY seq DESC) = 1
)
SELECT subreddit,
       row_number() OVER (
           PARTITION BY subreddit ORDER BY if(isnan(created_utc), NULL, created_utc) DESC NULLS LAST, id
       )::INT AS place,
       id, title, created_utc, score, num_comments
FROM latest
QUALIFY place <= 10
