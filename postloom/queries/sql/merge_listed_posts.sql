-- The compacted store with each link post's last storable sighting upserted.
-- uses: compact_post_store, mapped_sightings
WITH changes AS (
    SELECT post_id, descriptions, created_utc, source_url, post_url, category
    FROM mapped_sightings
    WHERE is_link AND NOT too_wide
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY pull_id DESC, position DESC) = 1
),
stored AS (SELECT * EXCLUDE (id, n_copies) FROM compact_post_store)
SELECT *, 'inserted' AS action FROM changes ANTI JOIN stored USING (post_id)
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN changes USING (post_id)
UNION ALL
SELECT
    post_id,
    c.descriptions,
    s.created_utc,
    c.source_url,
    s.post_url,
    s.category,
    CASE
        WHEN c.descriptions IS DISTINCT FROM s.descriptions THEN 'updated'
        WHEN c.source_url IS DISTINCT FROM s.source_url THEN 'updated'
        ELSE 'kept'
    END
FROM stored AS s
JOIN changes AS c USING (post_id)
