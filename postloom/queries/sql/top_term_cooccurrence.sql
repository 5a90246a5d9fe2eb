-- Each pair of a category's leading terms once.
-- uses: leading_term_pairs
SELECT category, term_a, term_b, n_a, n_b, n_both, npmi
FROM leading_term_pairs
WHERE index_a < index_b
