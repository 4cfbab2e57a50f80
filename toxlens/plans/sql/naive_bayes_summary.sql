-- uses: _corpus _cleaning _split _fit_all _features _naive_bayes
SELECT DISTINCT label, log_prior, 2 AS n_classes, CAST((SELECT v FROM vsize) AS INTEGER) AS n_features, 'multinomial' AS model_type
FROM nb
