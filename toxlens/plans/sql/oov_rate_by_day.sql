-- uses: _corpus _cleaning _split _fit_all _features _naive_bayes _posts
, per_post AS (
    SELECT p.post_id, CAST(timezone('UTC', p.posted_at) AS DATE) AS day,
           len(list_filter(t.ft, lambda w: w <> '')) AS n_words,
           coalesce((SELECT sum(cnt) FROM post_long l WHERE l.post_id = p.post_id), 0) AS n_in
    FROM posts p JOIN post_tokens t USING (post_id)
)
SELECT day, count(*) AS n_posts, sum(n_words) AS n_words, sum(n_words - n_in) AS n_oov,
       CASE WHEN sum(n_words) > 0 THEN sum(n_words - n_in) / sum(n_words) END AS oov_rate,
       count(*) FILTER (WHERE n_in = 0) AS n_zero_vector
FROM per_post GROUP BY day
