-- uses: _corpus _cleaning _split _fit_all _features _naive_bayes
, g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM nb_test GROUP BY score),
c AS (
    SELECT score, pos, neg,
           sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
           sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
           lead(pos) OVER (ORDER BY score DESC) AS next_pos, lead(neg) OVER (ORDER BY score DESC) AS next_neg,
           row_number() OVER (ORDER BY score DESC) AS k
    FROM g
),
totals AS (SELECT sum(pos) AS p, sum(neg) AS n FROM g)
SELECT CAST('inf' AS DOUBLE) AS threshold, CASE WHEN n > 0 THEN 0.0 END AS fpr, CASE WHEN p > 0 THEN 0.0 END AS tpr FROM totals
UNION ALL
SELECT score, CASE WHEN n > 0 THEN fp / n END, CASE WHEN p > 0 THEN tp / p END
FROM c CROSS JOIN totals
WHERE k = 1 OR next_pos IS NULL OR NOT (pos = next_pos AND neg = next_neg)
