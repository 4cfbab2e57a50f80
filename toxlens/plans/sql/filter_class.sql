-- uses: _corpus _cleaning
SELECT row_no, tweet FROM corpus WHERE "class" = 0
