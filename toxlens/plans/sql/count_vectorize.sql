-- uses: _corpus _cleaning _split _fit_all _features
, doc_terms AS (
    SELECT row_no, term, count(*) AS n FROM (SELECT row_no, unnest(filtered_tokens) AS term FROM docs) GROUP BY row_no, term
)
SELECT d.row_no, f.idx, f.n
FROM docs d LEFT JOIN (SELECT t.row_no, v.idx, t.n FROM doc_terms t JOIN vocab v USING (term)) f USING (row_no)
