-- Weighted multinomial naive Bayes (smoothing 1) and its scores on the test set.
, vsize AS (SELECT count(*) AS v FROM vocab),
s_cj AS (
    SELECT label, idx, sum(class_weight * value) AS s FROM train_long WHERE idx IS NOT NULL GROUP BY label, idx
),
s_full AS (
    SELECT l.label, v.idx, v.term, coalesce(s.s, 0.0) AS s
    FROM (VALUES (0), (1)) l(label) CROSS JOIN vocab v LEFT JOIN s_cj s ON s.label = l.label AND s.idx = v.idx
),
s_tot AS (SELECT label, sum(s) AS st FROM s_full GROUP BY label),
w_c AS (
    SELECT l.label, coalesce(t.wc, 0.0) AS wc
    FROM (VALUES (0), (1)) l(label)
    LEFT JOIN (SELECT label, sum(class_weight) AS wc FROM train_docs JOIN weights USING (label) GROUP BY label) t USING (label)
),
nb AS (
    SELECT f.label, f.idx, f.term,
           ln((p.wc + 1.0) / ((SELECT sum(wc) FROM w_c) + 2.0)) AS log_prior,
           ln((f.s + 1.0) / (t.st + vsize.v)) AS log_likelihood
    FROM s_full f JOIN s_tot t USING (label) JOIN w_c p USING (label) CROSS JOIN vsize
),
prior0 AS (SELECT DISTINCT log_prior AS p FROM nb WHERE label = 0),
prior1 AS (SELECT DISTINCT log_prior AS p FROM nb WHERE label = 1),
test_dot AS (
    SELECT t.row_no, n.label AS c, sum(t.value * n.log_likelihood ORDER BY t.idx) AS dot
    FROM test_long t JOIN nb n ON n.idx = t.idx GROUP BY t.row_no, n.label
),
test_raw AS (
    SELECT d.row_no, d.label,
           prior0.p + coalesce(d0.dot, 0.0) AS raw_0,
           prior1.p + coalesce(d1.dot, 0.0) AS raw_1
    FROM test_docs d CROSS JOIN prior0 CROSS JOIN prior1
    LEFT JOIN test_dot d0 ON d0.row_no = d.row_no AND d0.c = 0
    LEFT JOIN test_dot d1 ON d1.row_no = d.row_no AND d1.c = 1
),
nb_test AS (
    SELECT row_no, label, raw_0, raw_1,
           CASE WHEN raw_1 >= raw_0 THEN 1.0 / (1.0 + exp(raw_0 - raw_1))
                ELSE exp(raw_1 - raw_0) / (1.0 + exp(raw_1 - raw_0)) END AS score,
           CAST(raw_1 > raw_0 AS INTEGER) AS prediction
    FROM test_raw
)
