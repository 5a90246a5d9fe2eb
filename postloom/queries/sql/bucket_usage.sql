-- Per hash bucket, the labelled texts, distinct terms and occurrences that fall in it.
-- uses: labelled_terms, term_buckets
SELECT
    bucket,
    count(DISTINCT tag_id) AS doc_freq,
    count(DISTINCT term) AS n_terms,
    sum(tf) AS n_uses
FROM labelled_terms
JOIN term_buckets USING (term)
GROUP BY bucket
