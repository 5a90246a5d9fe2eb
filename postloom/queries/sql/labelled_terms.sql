-- One row per labelled text with a category and distinct term of it.
-- uses: cleaned_texts
SELECT tag_id, term, count(*) AS tf
FROM (
    SELECT tag_id, unnest(terms) AS term
    FROM labelled_texts
    JOIN cleaned_texts ON descriptions = raw_text
    WHERE category IS NOT NULL
)
GROUP BY ALL
