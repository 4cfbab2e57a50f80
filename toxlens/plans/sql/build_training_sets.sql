-- uses: _corpus _cleaning _split _fit_all _features
SELECT 'train' AS split, row_no, label, class_weight, idx, value FROM train_long
UNION ALL
SELECT 'test', row_no, label, class_weight, idx, value FROM test_long
