-- The base form of every token that occurs, found by trying each ending on it.
-- uses: tokenize_text, tokenized_texts
WITH all_tokens AS (
    SELECT unnest(tokens) AS token FROM tokenized_texts
    UNION SELECT unnest(words) FROM tokenize_text
),
swaps (ending, base) AS (
    VALUES ('s', ''), ('es', ''), ('ed', ''), ('ing', ''),
        ('es', 'e'), ('ed', 'e'), ('ing', 'e'), ('ies', 'y')
),
candidates AS (
    SELECT form AS token, lemma FROM verb_forms
    UNION
    SELECT token, left(token, length(token) - length(ending)) || base AS swapped
    FROM all_tokens
    JOIN swaps ON ends_with(token, ending)
    WHERE token NOT IN (SELECT form FROM verb_forms) AND swapped IN (SELECT lemma FROM verb_forms)
)
SELECT token, coalesce(first(lemma ORDER BY length(lemma), lemma), token) AS lemma
FROM all_tokens
LEFT JOIN candidates USING (token)
GROUP BY token
