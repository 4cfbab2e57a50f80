-- uses: _corpus _cleaning _split _fit_all _features _naive_bayes
, ratio AS (
    SELECT a.term, b.log_likelihood - a.log_likelihood AS log_ratio
    FROM nb a JOIN nb b ON a.idx = b.idx AND a.label = 0 AND b.label = 1
)
SELECT CAST(row_number() OVER (ORDER BY log_ratio DESC, term) AS INTEGER) AS rank, term, log_ratio
FROM ratio QUALIFY row_number() OVER (ORDER BY log_ratio DESC, term) <= 20
