-- uses: _corpus _cleaning _split _fit_all _features _naive_bayes _posts
, per AS (
    SELECT account_id, count(*) AS n_posts, count(*) FILTER (WHERE prediction = 1) AS n_flagged
    FROM scored_posts GROUP BY account_id
)
SELECT CAST(row_number() OVER (ORDER BY n_flagged DESC, account_id) AS INTEGER) AS rank, account_id, n_posts, n_flagged,
       n_flagged / n_posts AS flag_share
FROM per QUALIFY row_number() OVER (ORDER BY n_flagged DESC, account_id) <= 20
