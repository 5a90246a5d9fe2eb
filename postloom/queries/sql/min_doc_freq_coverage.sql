-- What each minimum document frequency keeps.
-- uses: labelled_terms, term_buckets, bucket_usage
SELECT
    min_doc_freq,
    count(bucket) AS n_buckets,
    CAST(coalesce(sum(kept.n_terms), 0) AS BIGINT) AS n_terms,
    count(*) FILTER (WHERE kept.n_terms > 1) AS n_shared_buckets,
    (SELECT count(category) FROM labelled_texts) - (
        SELECT count(DISTINCT tag_id)
        FROM labelled_terms
        JOIN term_buckets USING (term)
        JOIN bucket_usage USING (bucket)
        WHERE doc_freq >= min_doc_freq
    ) AS n_empty_docs,
    coalesce(sum(n_uses), 0) / (SELECT sum(tf) FROM labelled_terms) AS kept_share
FROM unnest([100, 500, 1000, 2500, 5000, 7500, 10000, 15000, 20000]) AS thresholds (min_doc_freq)
LEFT JOIN bucket_usage AS kept ON kept.doc_freq >= min_doc_freq
GROUP BY min_doc_freq
