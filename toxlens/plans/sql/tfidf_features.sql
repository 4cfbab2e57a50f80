-- uses: _corpus _cleaning _split _fit_all _features
, doc_terms AS (
    SELECT row_no, term, count(*) AS n FROM (SELECT row_no, unnest(filtered_tokens) AS term FROM docs) GROUP BY row_no, term
)
SELECT d.row_no, f.idx, f.value
FROM docs d LEFT JOIN (SELECT t.row_no, i.idx, t.n * i.idf AS value FROM doc_terms t JOIN idf i USING (term)) f USING (row_no)
