-- Each user's posts as last fetched.
SELECT
    user_name,
    post_id,
    descriptions,
    created_utc,
    fetched_at,
    count(DISTINCT fetched_at) OVER (PARTITION BY user_name, post_id) AS n_fetches
FROM user_posts
WHERE user_name IS NOT NULL AND post_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_name, post_id
    ORDER BY fetched_at DESC, descriptions DESC NULLS LAST, created_utc DESC NULLS LAST
)
