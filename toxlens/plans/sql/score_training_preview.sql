-- uses: _corpus _cleaning _split _fit_all _features _naive_bayes
, pick AS (SELECT row_no, label FROM train_docs ORDER BY row_no LIMIT 10),
pick_long AS (SELECT t.* FROM train_long t JOIN pick USING (row_no)),
dot AS (
    SELECT t.row_no, n.label AS c, sum(t.value * n.log_likelihood ORDER BY t.idx) AS dot
    FROM pick_long t JOIN nb n ON n.idx = t.idx GROUP BY t.row_no, n.label
),
raw AS (
    SELECT p.row_no, p.label, prior0.p + coalesce(d0.dot, 0.0) AS raw_0, prior1.p + coalesce(d1.dot, 0.0) AS raw_1
    FROM pick p CROSS JOIN prior0 CROSS JOIN prior1
    LEFT JOIN dot d0 ON d0.row_no = p.row_no AND d0.c = 0
    LEFT JOIN dot d1 ON d1.row_no = p.row_no AND d1.c = 1
)
SELECT row_no, label,
       CASE WHEN raw_1 >= raw_0 THEN 1.0 / (1.0 + exp(raw_0 - raw_1))
            ELSE exp(raw_1 - raw_0) / (1.0 + exp(raw_1 - raw_0)) END AS probability,
       CAST(raw_1 > raw_0 AS INTEGER) AS prediction
FROM raw
