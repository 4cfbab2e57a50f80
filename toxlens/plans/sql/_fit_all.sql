, fit_docs AS (SELECT * FROM docs)
