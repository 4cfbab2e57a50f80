-- uses: _corpus _cleaning
SELECT * FROM corpus
