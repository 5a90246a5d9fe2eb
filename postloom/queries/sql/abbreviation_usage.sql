-- How often each acronym occurs as a word once digits are gone.
-- uses: parse_abbreviations, strip_digits, text_patterns
SELECT acronym, expansion, count(id) AS n_hits, count(DISTINCT id) AS n_rows
FROM parse_abbreviations
LEFT JOIN (
    SELECT id, unnest(regexp_extract_all(text, a_word)) AS acronym FROM strip_digits, text_patterns
) USING (acronym)
GROUP BY ALL
