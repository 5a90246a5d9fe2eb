-- The link posts after their board's old mark that no single run accepts.
-- uses: mapped_sightings, replay_ingest_runs
SELECT
    board,
    post_id,
    pull_id,
    created_utc,
    mark_before AS mark,
    CASE WHEN created_utc = mark_before THEN 'same_second' ELSE 'late' END AS reason
FROM mapped_sightings
JOIN replay_ingest_runs USING (board, pull_id)
WHERE is_link AND created_utc > old_mark
QUALIFY row_number() OVER (PARTITION BY board, post_id ORDER BY pull_id, position) = 1
    AND NOT bool_or(created_utc > mark_before) OVER (PARTITION BY board, post_id)
