-- The acronym dictionary; the last line for an acronym wins.
SELECT
    replace(fields[1], ' ', '') AS acronym,
    replace(split_part(fields[2], ',', 1), ' ', '') AS expansion,
    line_no
FROM (
    SELECT
        line_no,
        string_split(replace(replace(line, E'\t\t\t', E'\t'), E'\t\t', E'\t'), E'\t') AS fields
    FROM abbreviation_lines
)
WHERE len(fields) >= 2 AND acronym != ''
QUALIFY line_no = max(line_no) OVER (PARTITION BY acronym)
