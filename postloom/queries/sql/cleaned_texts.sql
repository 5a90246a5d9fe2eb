-- Every distinct text, null included, after all six cleaning steps.
-- uses: tokenized_texts, token_lemmas, stop_list
WITH lemmatized AS (
    SELECT descriptions, list(lemma ORDER BY place) AS lemmas
    FROM (
        SELECT descriptions, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM tokenized_texts
    )
    JOIN token_lemmas USING (token)
    GROUP BY descriptions
)
SELECT
    descriptions AS raw_text,
    clean_text,
    coalesce(lemmas, []) AS words,
    [w FOR w IN coalesce(lemmas, []) IF NOT list_contains(stops, w)] AS terms
FROM tokenized_texts
LEFT JOIN lemmatized USING (descriptions), stop_list
