-- uses: _corpus _cleaning
SELECT row_no, list_filter(string_split(clean_text, ' '), lambda t: NOT list_contains({{stop_words}}, lower(t))) AS filtered_tokens
FROM cleaned
