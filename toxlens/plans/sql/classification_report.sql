-- uses: _corpus _cleaning _split _fit_all _features _naive_bayes _cells
, per AS (
    SELECT '0' AS "row",
           CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS precision,
           CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS recall,
           CASE WHEN 2 * tn + fn + fp = 0 THEN 0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f1,
           tn + fp AS support
    FROM cells
    UNION ALL
    SELECT '1',
           CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END,
           CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END,
           CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END,
           tp + fn
    FROM cells
),
tot AS (SELECT sum(support) AS total FROM per)
SELECT "row", round_even(precision, 4) AS precision, round_even(recall, 4) AS recall, round_even(f1, 4) AS f1, CAST(support AS BIGINT) AS support FROM per
UNION ALL
SELECT 'accuracy', NULL, NULL, round_even(CASE WHEN total = 0 THEN 0 ELSE (tp + tn) / total END, 4), CAST(total AS BIGINT) FROM cells, tot
UNION ALL
SELECT 'macro avg', round_even(avg(precision), 4), round_even(avg(recall), 4), round_even(avg(f1), 4), CAST(sum(support) AS BIGINT) FROM per
UNION ALL
SELECT 'weighted avg',
       round_even(sum(precision * support) / sum(support), 4), round_even(sum(recall * support) / sum(support), 4),
       round_even(sum(f1 * support) / sum(support), 4), CAST(sum(support) AS BIGINT)
FROM per
