-- The records of the CSV files, each good, too_wide or bad_quoting.
-- uses: text_patterns
WITH records AS (
    SELECT file_name, line, '("(?:[^"\\]|\\.)*"|[^",]*)' AS field
    FROM corpus_lines, text_patterns
    WHERE regexp_matches(line, a_word)
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
),
split AS (
    SELECT
        file_name,
        regexp_matches(line, shape) AS well_quoted,
        [
            nullif(if(f LIKE '"%', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f), '')
            FOR f IN [regexp_extract(line, shape, 1), regexp_extract(line, shape, 2)]
        ] AS fields
    FROM (SELECT *, format('(?s)^{0}(?:,{0})?(?:,{0})*$', field) AS shape FROM records)
)
SELECT
    file_name,
    fields[1] AS category,
    fields[2] AS descriptions,
    CASE
        WHEN NOT well_quoted THEN 'bad_quoting'
        WHEN length(category) > 10 OR length(descriptions) > 1000 THEN 'too_wide'
        ELSE 'good'
    END AS status
FROM split
