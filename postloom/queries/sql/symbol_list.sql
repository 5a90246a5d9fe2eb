-- One row with all [symbol, replacement] pairs in the order in which they apply.
-- uses: text_patterns
SELECT coalesce(list([symbol, joined] ORDER BY kind = 'emoji', entry_no), []) AS symbols
FROM (
    SELECT
        *,
        coalesce(
            array_to_string(regexp_extract_all(translate(name, ',:', ''), a_word), '_'), ''
        ) AS joined
    FROM symbol_names, text_patterns
    WHERE kind IN ('emoticon', 'emoji') AND symbol != ''
)
