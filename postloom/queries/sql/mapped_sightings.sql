-- Every sighting in the store's columns. old_mark is null on unknown boards.
-- uses: explode_listings, board_marks
SELECT
    pull_id,
    position,
    board,
    old_mark,
    post_id,
    title AS descriptions,
    created_utc,
    url AS source_url,
    url_prefix || post_id AS post_url,
    category,
    old_mark IS NOT NULL AND post_id IS NOT NULL AND created_utc IS NOT NULL
        AND selftext IS NOT DISTINCT FROM '' AS is_link,
    (
        length(post_id) > 10 OR length(title) > 1000 OR length(url) > 1000
        OR length(url_prefix || post_id) > 100 OR length(category) > 20
    ) IS TRUE AS too_wide
FROM explode_listings
LEFT JOIN board_marks USING (board)
