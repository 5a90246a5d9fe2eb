-- One row per listed post of a usable pull.
-- uses: distinct_pulls
SELECT
    pull_id,
    CAST(place - 1 AS INTEGER) AS position,
    board,
    child ->> '$.data.id' AS post_id,
    child ->> '$.data.title' AS title,
    child ->> '$.data.selftext' AS selftext,
    CASE WHEN json_type(child, '$.data.created_utc') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try(to_timestamp(floor(CAST(child ->> '$.data.created_utc' AS DOUBLE))))
    END AS created_utc,
    child ->> '$.data.url' AS url
FROM (
    SELECT pull_id, board, unnest(children) AS child, generate_subscripts(children, 1) AS place
    FROM distinct_pulls
)
