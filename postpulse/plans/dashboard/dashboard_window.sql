SELECT row_number() OVER (ORDER BY created_at DESC, post_id)::INT AS position, *
FROM stored_posts
QUALIFY position <= 500
