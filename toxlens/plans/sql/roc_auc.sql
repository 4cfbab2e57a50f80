-- uses: _corpus _cleaning _split _fit_all _features _naive_bayes
, pairs AS (
    SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins,
           count(*) AS total
    FROM (SELECT score FROM nb_test WHERE label = 1) p CROSS JOIN (SELECT score FROM nb_test WHERE label = 0) n
)
SELECT CASE WHEN total > 0 THEN wins / total END AS auc FROM pairs
