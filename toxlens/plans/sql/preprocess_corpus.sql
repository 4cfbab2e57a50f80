-- uses: _corpus _cleaning
SELECT row_no, "count", hate_speech, offensive_language, neither, "class", tweet, clean_text, tokens, filtered_tokens, label
FROM stage
