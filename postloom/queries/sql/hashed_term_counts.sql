-- Each labelled text's buckets and counts.
-- uses: labelled_terms, term_buckets
SELECT
    tag_id,
    coalesce(list(bucket ORDER BY bucket) FILTER (WHERE bucket IS NOT NULL), []) AS buckets,
    coalesce(list(n ORDER BY bucket) FILTER (WHERE bucket IS NOT NULL), []) AS counts
FROM labelled_texts
LEFT JOIN (
    SELECT tag_id, bucket, CAST(sum(tf) AS INTEGER) AS n
    FROM labelled_terms
    JOIN term_buckets USING (term)
    GROUP BY ALL
) USING (tag_id)
WHERE category IS NOT NULL
GROUP BY tag_id
