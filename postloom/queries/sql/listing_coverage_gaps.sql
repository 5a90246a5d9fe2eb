-- Per board, its unusable pulls and the full ones that start after all earlier ones end.
-- uses: distinct_pulls, explode_listings
WITH spans AS (
    SELECT
        board,
        len(children) AS n_listed,
        (SELECT min(created_utc) FROM explode_listings AS s WHERE s.pull_id = p.pull_id) AS oldest,
        (
            SELECT max(created_utc)
            FROM explode_listings AS s
            WHERE s.board = p.board AND s.pull_id < p.pull_id
        ) AS seen_until
    FROM distinct_pulls AS p
)
SELECT
    board,
    count(*) AS n_pulls,
    count(*) FILTER (WHERE n_listed IS NULL) AS n_unusable,
    count(*) FILTER (WHERE n_listed >= 100) AS n_full,
    count(*) FILTER (WHERE n_listed >= 100 AND oldest > seen_until) AS n_gaps
FROM spans
GROUP BY board
