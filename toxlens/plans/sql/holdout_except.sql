-- uses: _corpus _cleaning _split
SELECT row_no, clean_text, label FROM test_docs
