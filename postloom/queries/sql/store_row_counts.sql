-- Rows and texts per store and category.
SELECT
    store,
    category,
    count(*) AS n_rows,
    count(*) - count(nullif(descriptions, '')) AS n_without_text,
    count(DISTINCT nullif(descriptions, '')) AS n_texts,
    CAST(sum(count(*)) OVER (PARTITION BY store) AS BIGINT) AS store_rows,
    n_rows / store_rows AS share
FROM (
    SELECT 'labelled_texts' AS store, category, descriptions FROM labelled_texts
    UNION ALL
    SELECT 'posts', category, descriptions FROM posts
)
GROUP BY store, category
