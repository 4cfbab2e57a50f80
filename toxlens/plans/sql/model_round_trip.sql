-- uses: _corpus _cleaning _split _fit_all _features _naive_bayes
SELECT row_no, score AS probability, prediction FROM nb_test
