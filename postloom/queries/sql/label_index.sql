-- The classes numbered by size.
SELECT
    category,
    count(*) AS n_rows,
    CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS DOUBLE) AS label
FROM labelled_texts
WHERE category IS NOT NULL
GROUP BY category
