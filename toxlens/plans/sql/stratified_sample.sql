-- uses: _corpus _cleaning _split
SELECT row_no, label FROM train_docs
