-- Titles without digits.
-- uses: text_patterns
SELECT id, regexp_replace(descriptions, a_digit, '', 'g') AS text FROM posts, text_patterns
