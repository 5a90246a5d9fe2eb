-- Each user's most frequent category.
-- uses: stored_submissions
SELECT
    user_name,
    CAST(sum(n) OVER (PARTITION BY user_name) AS BIGINT) AS n_posts,
    category,
    n AS n_top,
    count(*) OVER (PARTITION BY user_name, n) > 1 AS is_tied
FROM (SELECT user_name, category, count(*) AS n FROM stored_submissions GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY n DESC, category) = 1
