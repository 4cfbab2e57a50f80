-- uses: _corpus _cleaning _split _fit_all _features _naive_bayes _posts
SELECT post_id, account_id, posted_at, received_at, score, prediction FROM scored_posts
