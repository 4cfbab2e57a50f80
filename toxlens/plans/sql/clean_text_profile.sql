-- uses: _corpus _cleaning
SELECT row_no, {{profile(tweet)}} AS profile_text FROM corpus
