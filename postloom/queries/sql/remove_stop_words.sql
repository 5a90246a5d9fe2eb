-- Title tokens without stop words.
-- uses: tokenize_text, stop_list
SELECT
    id,
    [w FOR w IN t.words IF NOT list_contains(stops, w)] AS words,
    CAST(len([w FOR w IN t.words IF list_contains(stops, w)]) AS INTEGER) AS n_removed
FROM tokenize_text AS t, stop_list
