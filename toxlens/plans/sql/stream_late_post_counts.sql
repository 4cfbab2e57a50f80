WITH posts AS (SELECT DISTINCT post_id, posted_at, received_at FROM incoming_posts)
SELECT CAST(timezone('UTC', posted_at) AS DATE) AS day, count(*) AS n_posts,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(posted_at)) / 1e6 > 7200) AS n_late,
       max((epoch_us(received_at) - epoch_us(posted_at)) / 1e6) AS max_lag_seconds
FROM posts GROUP BY CAST(timezone('UTC', posted_at) AS DATE)
