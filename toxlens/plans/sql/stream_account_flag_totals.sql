-- uses: _corpus _cleaning _split _fit_all _features _naive_bayes _posts
SELECT account_id, count(*) AS n_posts, count(*) FILTER (WHERE prediction = 1) AS n_flagged,
       min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at
FROM scored_posts GROUP BY account_id
