-- The five newest posts of each user's main category that the user did not submit.
-- uses: dominant_category_per_user, compact_post_store
SELECT
    user_name,
    CAST(row_number() OVER (PARTITION BY user_name ORDER BY created_utc DESC, post_id) AS INTEGER)
        AS slot,
    category,
    post_id,
    descriptions,
    created_utc
FROM dominant_category_per_user
JOIN compact_post_store USING (category)
ANTI JOIN user_posts USING (user_name, post_id)
WHERE created_utc IS NOT NULL
QUALIFY slot <= 5
