-- The sightings of each board by the first reason that decides their fate.
-- uses: mapped_sightings
WITH screened AS (
    SELECT
        *,
        CASE
            WHEN old_mark IS NULL THEN 'unknown_board'
            WHEN post_id IS NULL OR created_utc IS NULL THEN 'incomplete'
            WHEN created_utc <= old_mark THEN 'old'
            WHEN NOT is_link THEN 'not_link'
            WHEN too_wide THEN 'too_wide'
        END AS rejection
    FROM mapped_sightings
),
checked AS (
    SELECT
        board,
        CASE
            WHEN rejection IS NOT NULL THEN rejection
            WHEN row_number() OVER (PARTITION BY post_id, rejection ORDER BY pull_id, position) > 1
                THEN 'repeat'
            WHEN post_id IN (SELECT post_id FROM posts) THEN 'already_stored'
            ELSE 'appended'
        END AS outcome
    FROM screened
)
SELECT board, outcome, count(*) AS n FROM checked GROUP BY ALL
