-- uses: _corpus _cleaning _split _fit_all _features _naive_bayes _posts
SELECT lower(trim(lang)) AS lang, count(*) AS n_posts, count(*) FILTER (WHERE prediction = 1) AS n_flagged,
       count(*) FILTER (WHERE prediction = 1) / count(*) AS flag_rate
FROM scored_posts GROUP BY lower(trim(lang))
