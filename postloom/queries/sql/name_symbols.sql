-- Titles with every symbol replaced in turn.
-- uses: symbol_list
SELECT
    id,
    list_reduce(symbols, lambda t, s: [replace(t[1], s[1], s[2])], [descriptions])[1] AS text
FROM posts, symbol_list
