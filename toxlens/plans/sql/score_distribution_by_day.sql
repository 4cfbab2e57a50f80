-- uses: _corpus _cleaning _split _fit_all _features _naive_bayes _posts
, binned AS (SELECT CAST(timezone('UTC', posted_at) AS DATE) AS day, least(CAST(floor(score * 10) AS INTEGER), 9) AS bin FROM scored_posts),
days AS (SELECT day, count(*) AS total FROM binned GROUP BY day),
grid AS (SELECT day, total, CAST(range AS INTEGER) AS bin FROM days, range(10)),
counts AS (SELECT day, bin, count(*) AS n FROM binned GROUP BY day, bin)
SELECT g.day, g.bin, coalesce(c.n, 0) AS n, coalesce(c.n, 0) / g.total AS share
FROM grid g LEFT JOIN counts c USING (day, bin)
