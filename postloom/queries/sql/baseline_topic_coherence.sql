-- Three coherence measures of each category's leading terms.
-- uses: leading_term_pairs
WITH cosines AS (
    SELECT
        category,
        index_a,
        term_a,
        list_cosine_similarity(list(npmi ORDER BY index_b), list(total ORDER BY index_b)) AS cosine
    FROM (
        SELECT *, sum(npmi) OVER (PARTITION BY category, index_b) AS total FROM leading_term_pairs
    )
    GROUP BY ALL
),
pair_means AS (
    SELECT category, avg(npmi) AS c_npmi, avg(ln(q / (n_a / n))) AS u_mass
    FROM leading_term_pairs
    WHERE index_a < index_b
    GROUP BY category
)
SELECT category, list(term_a ORDER BY index_a) AS top_terms, avg(cosine) AS c_v, c_npmi, u_mass
FROM cosines
JOIN pair_means USING (category)
GROUP BY ALL
