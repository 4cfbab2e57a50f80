-- uses: _corpus _cleaning _split _fit_all _features _naive_bayes _posts
SELECT date_trunc('hour', posted_at) AS window_start, count(*) AS n_posts,
       count(*) FILTER (WHERE prediction = 1) AS n_flagged,
       count(*) FILTER (WHERE prediction = 1) / count(*) AS flag_rate
FROM scored_posts WHERE lag <= 7200 GROUP BY date_trunc('hour', posted_at)
