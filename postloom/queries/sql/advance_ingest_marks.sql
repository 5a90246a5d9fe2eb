-- Each board's mark before and after one load of all listings.
-- uses: board_marks, mapped_sightings
SELECT
    b.board,
    b.old_mark,
    count(DISTINCT s.post_id) AS n_posts,
    coalesce(max(s.created_utc), b.old_mark) AS new_mark
FROM board_marks AS b
LEFT JOIN mapped_sightings AS s ON s.board = b.board AND s.is_link AND s.created_utc > s.old_mark
GROUP BY b.board, b.old_mark
