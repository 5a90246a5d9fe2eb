-- Each pull once. children is null unless the pull is usable.
SELECT
    pull_id,
    board,
    fetched_at,
    CASE WHEN json_type(listing, '$.data.children') = 'ARRAY'
        THEN json_extract(listing, '$.data.children[*]')
    END AS children
FROM (
    SELECT DISTINCT
        pull_id,
        board,
        fetched_at,
        CASE WHEN status_code = 200 AND json_valid(body) THEN body END AS listing
    FROM listing_pulls
)
