, fit_docs AS (SELECT * FROM train_docs)
