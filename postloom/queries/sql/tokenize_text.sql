-- Titles as lower-case ASCII tokens. A dotted capital I lower-cases to i and a combining dot.
SELECT
    id,
    regexp_extract_all(lower(replace(coalesce(descriptions, ''), 'İ', 'i ')), '\w+') AS words
FROM posts
