-- Per category, the term occurrences that the labelled texts lack or rarely have.
-- uses: post_terms, term_idf
SELECT
    posts.category,
    count(DISTINCT id) AS n_posts,
    CAST(coalesce(sum(tf), 0) AS BIGINT) AS n_uses,
    CAST(coalesce(sum(tf) FILTER (WHERE doc_freq IS NULL), 0) AS BIGINT) AS n_unseen,
    CAST(coalesce(sum(tf) FILTER (WHERE doc_freq < 100), 0) AS BIGINT) AS n_rare,
    n_posts - count(DISTINCT id) FILTER (WHERE doc_freq >= 100) AS n_blind_posts,
    (n_unseen + n_rare) / nullif(n_uses, 0) AS unknown_share
FROM posts
LEFT JOIN post_terms USING (id)
LEFT JOIN term_idf USING (term)
WHERE posts.category IS NOT NULL
GROUP BY posts.category
