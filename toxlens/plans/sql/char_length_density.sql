-- uses: _corpus _cleaning _lengths
, vals AS (SELECT n_chars AS x FROM lengths WHERE n_chars IS NOT NULL),
st AS (SELECT count(*) AS n, stddev_samp(x) AS s, min(x) AS lo, max(x) AS hi FROM vals),
par AS (SELECT n, lo, hi, s * pow(n, -0.2) AS h FROM st WHERE n >= 2 AND hi > lo),
grid AS (
    SELECT CAST(range AS INTEGER) AS point,
           CASE WHEN range = 199 THEN hi ELSE lo + range * ((hi - lo) / 199) END AS x
    FROM par, range(200)
)
SELECT g.point, g.x,
       sum(exp(-((g.x - v.x) * (g.x - v.x)) / (2 * par.h * par.h))) / (par.n * par.h * sqrt(2 * pi())) AS density,
       sum(exp(-((g.x - v.x) * (g.x - v.x)) / (2 * par.h * par.h))) / (par.n * par.h * sqrt(2 * pi())) * par.n * (par.hi - par.lo) / 50 AS scaled
FROM grid g CROSS JOIN vals v CROSS JOIN par
GROUP BY g.point, g.x, par.n, par.h, par.hi, par.lo
