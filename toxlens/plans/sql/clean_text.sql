-- uses: _corpus _cleaning
SELECT row_no, clean_text FROM cleaned
