-- Document frequencies recounted over the old texts and the files' records together.
-- uses: corpus_records, cleaned_texts
WITH all_texts AS (
    SELECT descriptions, TRUE AS is_old FROM labelled_texts WHERE category IS NOT NULL
    UNION ALL
    SELECT descriptions, FALSE FROM corpus_records WHERE category IS NOT NULL AND status = 'good'
)
SELECT
    term,
    count(*) FILTER (WHERE is_old) AS old_freq,
    count(*) AS doc_freq,
    if(doc_freq >= 100, ln((SELECT count(*) + 1 FROM all_texts) / (doc_freq + 1)), 0) AS idf,
    old_freq < 100 AND doc_freq >= 100 AS newly_weighted
FROM (
    SELECT is_old, unnest(list_distinct(terms)) AS term
    FROM all_texts
    JOIN cleaned_texts ON descriptions = raw_text
)
GROUP BY term
