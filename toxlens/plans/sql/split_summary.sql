-- uses: _corpus _cleaning _split
, sides AS (SELECT 'train' AS split, label FROM train_docs UNION ALL SELECT 'test', label FROM test_docs),
per AS (SELECT split, label, count(*) AS n FROM sides GROUP BY split, label)
SELECT split, label, n, sum(n) OVER (PARTITION BY split) AS split_total FROM per
