-- uses: _corpus _cleaning _split _fit_all _features _naive_bayes _posts
SELECT account_id, date_trunc('hour', posted_at) AS window_start,
       count(*) FILTER (WHERE prediction = 1) AS n_flagged, count(*) AS n_posts
FROM scored_posts WHERE lag <= 7200 GROUP BY account_id, date_trunc('hour', posted_at)
HAVING count(*) FILTER (WHERE prediction = 1) >= 5
