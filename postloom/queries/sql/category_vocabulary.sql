-- Each category's terms, numbered by use.
-- uses: post_terms
SELECT
    category,
    term,
    CAST(row_number() OVER (PARTITION BY category ORDER BY sum(tf) DESC, term) - 1 AS INTEGER)
        AS term_index,
    CAST(sum(tf) AS BIGINT) AS n_uses,
    count(*) AS n_docs
FROM post_terms
WHERE category IS NOT NULL
GROUP BY category, term
QUALIFY term_index < 262144
