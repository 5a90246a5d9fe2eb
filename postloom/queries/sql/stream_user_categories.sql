-- Each user's most frequent category and last fetch.
-- uses: dominant_category_per_user, stored_submissions
SELECT user_name, n_posts, main.category, n_top, max(last_fetched_at) AS last_fetched_at
FROM dominant_category_per_user AS main
JOIN stored_submissions USING (user_name)
GROUP BY ALL
