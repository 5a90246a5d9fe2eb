-- The ten most used terms per category and UTC day.
-- uses: post_terms
SELECT
    category,
    day,
    CAST(row_number() OVER (PARTITION BY category, day ORDER BY sum(tf) DESC, term) AS INTEGER)
        AS rank,
    term,
    CAST(sum(tf) AS BIGINT) AS n_uses
FROM (SELECT *, CAST(make_timestamp(epoch_us(created_utc)) AS DATE) AS day FROM post_terms)
WHERE category IS NOT NULL AND day IS NOT NULL
GROUP BY category, day, term
QUALIFY rank <= 10
