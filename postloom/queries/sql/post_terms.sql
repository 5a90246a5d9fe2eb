-- One row per stored post and distinct term of it.
-- uses: clean_post_text
SELECT id, category, created_utc, term, count(*) AS tf
FROM (SELECT id, unnest(terms) AS term FROM clean_post_text)
JOIN posts USING (id)
GROUP BY ALL
