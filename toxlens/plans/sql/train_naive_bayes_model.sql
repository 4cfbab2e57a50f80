-- uses: _corpus _cleaning _split _fit_all _features _naive_bayes
SELECT label, idx, term, log_prior, log_likelihood FROM nb
