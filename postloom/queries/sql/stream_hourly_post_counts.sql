-- Distinct posts per category and UTC hour.
SELECT
    category,
    to_timestamp(floor(epoch(created_utc) / 3600) * 3600) AS hour_start,
    count(DISTINCT post_id) AS n_posts
FROM posts
WHERE post_id IS NOT NULL AND category IS NOT NULL AND created_utc IS NOT NULL
GROUP BY ALL
