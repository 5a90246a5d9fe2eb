-- The first storable sighting of each link post after its board's mark, unless it is stored.
-- uses: mapped_sightings
SELECT post_id, descriptions, created_utc, source_url, post_url, category
FROM mapped_sightings
ANTI JOIN posts USING (post_id)
WHERE is_link AND created_utc > old_mark AND NOT too_wide
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY pull_id, position) = 1
