-- uses: _corpus _cleaning
SELECT row_no, string_split(clean_text, ' ') AS tokens FROM cleaned
