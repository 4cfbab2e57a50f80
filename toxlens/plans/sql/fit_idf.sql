-- uses: _corpus _cleaning _split _fit_all _features
SELECT idx, term, df, idf FROM idf
