-- Title tokens in their base forms.
-- uses: tokenize_text, token_lemmas
SELECT id, coalesce(list(lemma ORDER BY place) FILTER (WHERE lemma IS NOT NULL), []) AS words
FROM posts
LEFT JOIN (
    SELECT id, unnest(words) AS token, generate_subscripts(words, 1) AS place FROM tokenize_text
) USING (id)
LEFT JOIN token_lemmas USING (token)
GROUP BY id
