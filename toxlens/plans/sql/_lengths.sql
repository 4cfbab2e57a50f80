-- Post length in characters and in words (runs of non-white-space).
, lengths AS (
    SELECT CAST(length(tweet) AS DOUBLE) AS n_chars,
           CAST(len(regexp_extract_all(tweet, '[^\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+')) AS DOUBLE) AS n_words
    FROM corpus
)
