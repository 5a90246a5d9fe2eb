-- Each CSV file's records by outcome.
-- uses: corpus_records
SELECT
    file_name,
    count(status) AS n_records,
    count(*) FILTER (WHERE status = 'bad_quoting') AS n_bad_quoting,
    count(*) FILTER (WHERE status = 'too_wide') AS n_too_wide,
    count(*) FILTER (WHERE status = 'good') AS n_loaded,
    count(*) FILTER (WHERE status = 'good' AND category IS NULL) AS n_unlabelled
FROM (SELECT DISTINCT file_name FROM corpus_lines)
LEFT JOIN corpus_records USING (file_name)
GROUP BY file_name
