-- Every stored post after all six cleaning steps.
-- uses: cleaned_texts
SELECT id, clean_text, words, terms
FROM posts
JOIN cleaned_texts ON descriptions IS NOT DISTINCT FROM raw_text
