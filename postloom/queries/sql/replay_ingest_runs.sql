-- The loads run one after another, each starting from the mark that the one before left.
-- uses: distinct_pulls, board_marks, mapped_sightings
WITH RECURSIVE runs AS (
    SELECT
        pull_id,
        board,
        len(children) AS n_listed,
        row_number() OVER (PARTITION BY board ORDER BY pull_id) AS run_no
    FROM distinct_pulls
    WHERE children IS NOT NULL
),
replayed (board, run_no, pull_id, mark_before, n_listed, n_accepted, mark_after) AS (
    SELECT board, 0::BIGINT, NULL::BIGINT, old_mark, 0::BIGINT, 0::BIGINT, old_mark
    FROM board_marks
    UNION ALL
    SELECT
        run.board,
        run.run_no,
        run.pull_id,
        previous.mark_after,
        run.n_listed,
        count(DISTINCT s.post_id),
        coalesce(max(s.created_utc), previous.mark_after)
    FROM replayed AS previous
    JOIN runs AS run ON run.board = previous.board AND run.run_no = previous.run_no + 1
    LEFT JOIN mapped_sightings AS s
        ON s.pull_id = run.pull_id AND s.is_link AND s.created_utc > previous.mark_after
    GROUP BY run.board, run.run_no, run.pull_id, previous.mark_after, run.n_listed
)
SELECT pull_id, board, mark_before, n_listed, n_accepted, mark_after
FROM replayed
WHERE run_no > 0
