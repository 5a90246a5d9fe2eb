-- Unusable pulls, too-wide new posts and bad CSV records, by where they come from.
-- uses: distinct_pulls, mapped_sightings, corpus_records
SELECT feed, origin, reason, count(*) AS n
FROM (
    SELECT
        'listings' AS feed,
        board AS origin,
        CASE
            WHEN status_code IS NULL THEN 'no_answer'
            WHEN status_code != 200 THEN 'bad_status'
            WHEN body IS NULL THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'malformed_body'
            ELSE 'no_children'
        END AS reason
    FROM (SELECT DISTINCT * FROM listing_pulls)
    WHERE pull_id IN (SELECT pull_id FROM distinct_pulls WHERE children IS NULL)
    UNION ALL
    SELECT 'listings', board, 'too_wide'
    FROM mapped_sightings
    WHERE is_link AND created_utc > old_mark AND too_wide
    UNION ALL
    SELECT 'corpus', file_name, status FROM corpus_records WHERE status != 'good'
)
GROUP BY ALL
