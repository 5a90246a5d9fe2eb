-- Each term's hash bucket: MurmurHash3 (x86, 32 bits, seed 42) of its ASCII bytes, modulo 2^18.
-- Multiplying by 2^32 + 1 writes a word twice in a row, so that a right shift rotates it.
-- uses: labelled_terms, post_terms
WITH words AS (
    SELECT
        term,
        [
            list_sum([ascii(term[i + j])::HUGEINT << (8 * j) FOR j IN range(4)])
            FOR i IN range(1, length(term) + 2, 4)
        ] AS blocks
    FROM (SELECT term FROM labelled_terms UNION SELECT term FROM post_terms)
),
scrambled AS (
    SELECT
        term,
        [
            ((k * 3432918353 % 4294967296 * 4294967297) >> 17) * 461845907 % 4294967296
            FOR k IN blocks
        ] AS blocks
    FROM words
),
mixed AS (
    SELECT
        term,
        blocks[-1] AS tail,
        list_reduce(
            blocks[:-2],
            lambda h, k: (((xor(h, k) * 4294967297) >> 19) * 5 + 3864292196) % 4294967296,
            42::HUGEINT
        ) AS body
    FROM scrambled
)
SELECT term, CAST(xor(h3, h3 >> 16) % 262144 AS INTEGER) AS bucket
FROM (
    SELECT
        term,
        xor(xor(body, tail), length(term)) AS h1,
        xor(h1, h1 >> 16) * 2246822507 % 4294967296 AS h2,
        xor(h2, h2 >> 13) * 3266489909 % 4294967296 AS h3
    FROM mixed
)
