-- uses: _corpus _cleaning _split _fit_all _features _naive_bayes
SELECT row_no, label, score FROM nb_test
