-- uses: _corpus _cleaning _split _fit_all _features _naive_bayes
SELECT row_no, prediction, CASE WHEN prediction = 1 THEN 'HATE SPEECH' ELSE 'NOT HATE SPEECH' END AS label_name,
       greatest(score, 1 - score) AS confidence
FROM nb_test
