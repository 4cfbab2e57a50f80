-- uses: _corpus _cleaning _split _fit_all _features _naive_bayes
SELECT a.actual, p.predicted, (SELECT count(*) FROM nb_test WHERE label = a.actual AND prediction = p.predicted) AS n
FROM (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) p(predicted)
