-- Titles with whole-word acronyms replaced.
-- uses: text_patterns, expansion_map
SELECT
    id,
    array_to_string([coalesce(expansions[w], w) FOR w IN words], ' ') AS text,
    CAST(coalesce(len([w FOR w IN words IF expansions[w] IS NOT NULL]), 0) AS INTEGER) AS n_replaced
FROM (SELECT id, regexp_extract_all(descriptions, a_word) AS words FROM posts, text_patterns),
    expansion_map
