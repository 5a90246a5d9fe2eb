-- The first greatest entry of each vector, ignoring nulls and NaN.
SELECT
    vec_id,
    CASE WHEN weight IS NOT NULL THEN list_position(embedding, weight) - 1 END AS topic,
    weight
FROM (SELECT *, list_max([x FOR x IN embedding IF NOT isnan(x)]) AS weight FROM embeddings)
