-- uses: _corpus _cleaning
SELECT row_no, tweet, clean_text, filtered_tokens, label FROM stage ORDER BY row_no LIMIT 5
