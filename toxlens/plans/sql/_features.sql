-- Vocabulary, IDF, class weights and long-form TF-IDF of train and test.
, fit_terms AS (
    SELECT row_no, term, count(*) AS n FROM (SELECT row_no, unnest(filtered_tokens) AS term FROM fit_docs) GROUP BY row_no, term
),
candidates AS (
    SELECT term, sum(n) AS tf, count(*) AS df FROM fit_terms GROUP BY term HAVING count(*) >= 5
),
vocab AS (
    SELECT CAST(row_number() OVER (ORDER BY tf DESC, term) - 1 AS INTEGER) AS idx, term, tf, df
    FROM candidates
    QUALIFY row_number() OVER (ORDER BY tf DESC, term) <= 20000
),
n_fit AS (SELECT count(*) AS n FROM fit_docs),
idf AS (
    SELECT v.idx, v.term, v.df, ln((n_fit.n + 1.0) / (v.df + 1.0)) AS idf FROM vocab v, n_fit
),
label_counts AS (
    SELECT l.label, coalesce(c.n, 1) AS n
    FROM (VALUES (0), (1)) l(label) LEFT JOIN (SELECT label, count(*) AS n FROM fit_docs GROUP BY label) c USING (label)
),
weights AS (
    SELECT lc.label, CAST(n_fit.n AS DOUBLE) / (2.0 * lc.n) AS class_weight FROM label_counts lc, n_fit
),
train_terms AS (
    SELECT row_no, term, count(*) AS n FROM (SELECT row_no, unnest(filtered_tokens) AS term FROM train_docs) GROUP BY row_no, term
),
test_terms AS (
    SELECT row_no, term, count(*) AS n FROM (SELECT row_no, unnest(filtered_tokens) AS term FROM test_docs) GROUP BY row_no, term
),
train_long AS (
    SELECT d.row_no, d.label, w.class_weight, f.idx, f.value
    FROM train_docs d JOIN weights w USING (label)
    LEFT JOIN (SELECT t.row_no, i.idx, t.n * i.idf AS value FROM train_terms t JOIN idf i USING (term)) f USING (row_no)
),
test_long AS (
    SELECT d.row_no, d.label, w.class_weight, f.idx, f.value
    FROM test_docs d JOIN weights w USING (label)
    LEFT JOIN (SELECT t.row_no, i.idx, t.n * i.idf AS value FROM test_terms t JOIN idf i USING (term)) f USING (row_no)
)
