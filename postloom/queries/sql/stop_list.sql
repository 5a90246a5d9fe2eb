-- One row with the stop words in lower case.
SELECT coalesce(list(lower(replace(word, 'İ', 'i '))), []) AS stops FROM stop_words
