-- The first storable sighting of every link post.
-- uses: mapped_sightings
SELECT post_id, descriptions, created_utc, source_url, post_url, category
FROM mapped_sightings
WHERE is_link AND NOT too_wide
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY pull_id, position) = 1
