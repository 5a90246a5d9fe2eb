-- One row with the acronym dictionary as a map.
-- uses: parse_abbreviations
SELECT map_from_entries(list((acronym, expansion))) AS expansions FROM parse_abbreviations
