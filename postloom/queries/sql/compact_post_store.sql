-- Each post's row with the lowest id.
SELECT
    post_id,
    id,
    descriptions,
    created_utc,
    source_url,
    post_url,
    category,
    count(*) OVER (PARTITION BY post_id) AS n_copies
FROM posts
WHERE post_id IS NOT NULL
QUALIFY id = min(id) OVER (PARTITION BY post_id)
