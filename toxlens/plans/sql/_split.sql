-- Exact stratified 80% sample by seeded MD5 order, and the EXCEPT DISTINCT test set.
, ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY label ORDER BY md5('42:' || CAST(row_no AS VARCHAR)), row_no) AS rn,
           count(*) OVER (PARTITION BY label) AS n_label
    FROM docs
),
flagged AS (
    SELECT row_no, clean_text, filtered_tokens, label, rn <= floor(n_label * 0.8) AS is_train FROM ranked
),
train_docs AS (
    SELECT row_no, clean_text, filtered_tokens, label FROM flagged WHERE is_train
),
test_docs AS (
    SELECT min(row_no) AS row_no, clean_text, label, arg_min(filtered_tokens, row_no) AS filtered_tokens
    FROM flagged GROUP BY clean_text, label HAVING NOT bool_or(is_train)
)
