-- One row per listed post of a usable page of a user's submissions.
WITH pulls AS (
    SELECT DISTINCT
        pull_id,
        user_name,
        fetched_at,
        CASE WHEN status_code = 200 AND json_valid(body) THEN body END AS page
    FROM user_pulls
),
usable AS (
    SELECT *, json_extract(page, '$.data.children[*]') AS children
    FROM pulls
    WHERE json_type(page, '$.data.children') = 'ARRAY'
)
SELECT
    pull_id,
    CAST(place - 1 AS INTEGER) AS position,
    user_name,
    child ->> '$.data.id' AS post_id,
    child ->> '$.data.title' AS descriptions,
    CASE WHEN json_type(child, '$.data.created_utc') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try(to_timestamp(floor(CAST(child ->> '$.data.created_utc' AS DOUBLE))))
    END AS created_utc,
    fetched_at
FROM (SELECT *, unnest(children) AS child, generate_subscripts(children, 1) AS place FROM usable)
