-- The pairs of user and post whose stored post has a category.
-- uses: compact_post_store
SELECT user_name, post_id, category, stored.descriptions, max(fetched_at) AS last_fetched_at
FROM user_posts
JOIN compact_post_store AS stored USING (post_id)
WHERE user_name IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
