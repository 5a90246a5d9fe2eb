-- The store and the marks after an undisturbed load, per category.
-- uses: ingest_new_posts, advance_ingest_marks
SELECT
    category,
    count(*) AS n_rows,
    count(DISTINCT post_id) AS n_post_ids,
    count(*) FILTER (WHERE added) AS n_added,
    (
        SELECT max(new_mark)
        FROM advance_ingest_marks
        JOIN boards USING (board)
        WHERE boards.category = store.category
    ) AS newest_mark
FROM (
    SELECT category, post_id, FALSE AS added FROM posts
    UNION ALL
    SELECT category, post_id, TRUE FROM ingest_new_posts
) AS store
GROUP BY category
