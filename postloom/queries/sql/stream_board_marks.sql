-- Each board's runs summed up.
-- uses: replay_ingest_runs
SELECT
    board,
    count(*) AS n_runs,
    CAST(sum(n_accepted) AS BIGINT) AS n_accepted,
    arg_max(mark_after, pull_id) AS mark
FROM replay_ingest_runs
GROUP BY board
