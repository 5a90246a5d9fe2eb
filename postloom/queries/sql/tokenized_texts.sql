-- Every distinct text of the stores and CSV files after the first four cleaning steps.
-- uses: corpus_records, text_patterns, expansion_map, symbol_list
WITH texts AS (
    SELECT descriptions FROM posts
    UNION SELECT descriptions FROM labelled_texts
    UNION SELECT descriptions FROM corpus_records
),
split AS (
    SELECT
        descriptions,
        regexp_extract_all(regexp_replace(descriptions, a_digit, '', 'g'), a_word) AS words
    FROM texts, text_patterns
),
expanded AS (
    SELECT descriptions, array_to_string([coalesce(expansions[w], w) FOR w IN words], ' ') AS text
    FROM split, expansion_map
),
named AS MATERIALIZED (
    SELECT
        descriptions,
        list_reduce(symbols, lambda t, s: [replace(t[1], s[1], s[2])], [text])[1] AS clean_text
    FROM expanded, symbol_list
)
SELECT
    *,
    regexp_extract_all(lower(replace(coalesce(clean_text, ''), 'İ', 'i ')), '\w+') AS tokens
FROM named
