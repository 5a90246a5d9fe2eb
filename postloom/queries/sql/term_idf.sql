-- Document frequency and inverse document frequency of each term.
-- uses: labelled_terms
SELECT
    term,
    count(*) AS doc_freq,
    CASE WHEN count(*) >= 100
        THEN ln((SELECT count(category) + 1 FROM labelled_texts) / (count(*) + 1))
        ELSE 0
    END AS idf
FROM labelled_terms
GROUP BY term
