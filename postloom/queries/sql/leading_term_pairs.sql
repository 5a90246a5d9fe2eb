-- Every ordered pair of a category's ten most used terms, with its document counts.
-- uses: category_vocabulary, clean_post_text
WITH leaders AS (
    SELECT *
    FROM category_vocabulary
    WHERE term_index < 10 AND category IN ('Business', 'Sci/Tech', 'Sports', 'World')
)
SELECT
    category,
    a.term_index AS index_a,
    b.term_index AS index_b,
    a.term AS term_a,
    b.term AS term_b,
    count(*) AS n,
    count(*) FILTER (WHERE list_contains(terms, a.term)) AS n_a,
    count(*) FILTER (WHERE list_contains(terms, b.term)) AS n_b,
    count(*) FILTER (WHERE list_has_all(terms, [a.term, b.term])) AS n_both,
    n_both / n + 1e-12 AS q,
    ln(q / ((n_a / n) * (n_b / n))) / -ln(q) AS npmi
FROM leaders AS a
JOIN leaders AS b USING (category)
JOIN posts USING (category)
JOIN clean_post_text USING (id)
GROUP BY category, index_a, index_b, term_a, term_b
