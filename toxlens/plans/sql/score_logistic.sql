-- uses: _corpus _cleaning _split _fit_all _features _naive_bayes
, coef AS (
    SELECT a.idx, b.log_likelihood - a.log_likelihood AS b FROM nb a JOIN nb b ON a.idx = b.idx AND a.label = 0 AND b.label = 1
),
b0 AS (SELECT (SELECT p FROM prior1) - (SELECT p FROM prior0) AS b0),
dot AS (SELECT t.row_no, sum(t.value * c.b ORDER BY t.idx) AS d FROM test_long t JOIN coef c ON c.idx = t.idx GROUP BY t.row_no),
m AS (SELECT d.row_no, b0.b0 + coalesce(dot.d, 0.0) AS margin FROM test_docs d CROSS JOIN b0 LEFT JOIN dot USING (row_no))
SELECT row_no, margin, 1.0 / (1.0 + exp(-margin)) AS probability, CAST(1.0 / (1.0 + exp(-margin)) > 0.5 AS INTEGER) AS prediction
FROM m
