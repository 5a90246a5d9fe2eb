-- Each board with its mark before the load.
SELECT boards.*, coalesce(max(last_time), TIMESTAMPTZ '2023-05-10 00:00:00+00') AS old_mark
FROM boards
LEFT JOIN ingest_marks USING (board)
GROUP BY ALL
