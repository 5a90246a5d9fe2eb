-- Each post's term counts over its category's vocabulary.
-- uses: post_terms, category_vocabulary
SELECT
    id,
    category,
    (SELECT count(*)::INTEGER FROM category_vocabulary AS v WHERE v.category = posts.category)
        AS vocabulary_size,
    coalesce(indices, []) AS indices,
    coalesce(counts, []) AS counts
FROM posts
LEFT JOIN (
    SELECT
        id,
        list(term_index ORDER BY term_index) AS indices,
        list(tf::INTEGER ORDER BY term_index) AS counts
    FROM post_terms
    JOIN category_vocabulary USING (category, term)
    GROUP BY id
) USING (id)
WHERE category IS NOT NULL
