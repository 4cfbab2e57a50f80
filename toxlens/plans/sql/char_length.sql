-- uses: _corpus _cleaning
SELECT row_no, CAST(length(tweet) AS INTEGER) AS n_chars FROM corpus
