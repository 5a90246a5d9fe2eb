-- The weight of each term in each labelled text.
-- uses: labelled_terms, term_idf
SELECT tag_id, term, CAST(tf AS INTEGER) AS tf, tf * idf AS weight
FROM labelled_terms
JOIN term_idf USING (term)
