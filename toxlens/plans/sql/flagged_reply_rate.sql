-- uses: _corpus _cleaning _split _fit_all _features _naive_bayes _posts
SELECT parent.prediction AS parent_flagged, count(*) AS n_replies,
       count(*) FILTER (WHERE child.prediction = 1) AS n_flagged_replies,
       count(*) FILTER (WHERE child.prediction = 1) / count(*) AS rate
FROM scored_posts child JOIN scored_posts parent ON parent.post_id = child.reply_to
GROUP BY parent.prediction
