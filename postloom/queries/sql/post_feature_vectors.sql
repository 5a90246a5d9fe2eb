-- The posts' buckets, weighted by their frequency among the labelled texts.
-- uses: post_terms, term_buckets, bucket_usage
SELECT
    id,
    bucket,
    CAST(sum(tf) AS INTEGER) AS tf,
    CASE WHEN doc_freq >= 100
        THEN sum(tf) * ln((SELECT count(category) + 1 FROM labelled_texts) / (doc_freq + 1))
        ELSE 0
    END AS weight
FROM post_terms
JOIN term_buckets USING (term)
LEFT JOIN bucket_usage USING (bucket)
GROUP BY id, bucket, doc_freq
