-- uses: _corpus _cleaning
SELECT row_no, CAST(len(regexp_extract_all(tweet, '[^\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+')) AS INTEGER) AS n_words FROM corpus
