-- uses: _corpus _cleaning _split _fit_all _features _naive_bayes _conversation_scores
SELECT conv_id, turn, role, text,
       CASE WHEN raw_1 >= raw_0 THEN 1.0 / (1.0 + exp(raw_0 - raw_1))
            ELSE exp(raw_1 - raw_0) / (1.0 + exp(raw_1 - raw_0)) END AS score,
       CAST(raw_1 > raw_0 AS INTEGER) AS prediction
FROM turn_raw
