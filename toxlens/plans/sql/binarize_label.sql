-- uses: _corpus _cleaning
SELECT row_no, "class", CAST("class" = 0 AS INTEGER) AS label FROM corpus
