-- uses: _corpus _cleaning _lengths
, vals AS (SELECT n_chars AS x FROM lengths WHERE n_chars IS NOT NULL),
rng AS (
    SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo0,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi0
    FROM vals
),
par AS (SELECT lo0, (hi0 - lo0) / 50 AS w FROM rng WHERE lo0 IS NOT NULL),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(50)),
edges AS (SELECT bin, lo0 + bin * w AS lo, lo0 + (bin + 1) * w AS hi FROM bins, par),
counts AS (
    SELECT e.bin, count(*) AS n FROM vals v JOIN edges e ON v.x >= e.lo AND (v.x < e.hi OR e.bin = 50 - 1)
    GROUP BY e.bin
)
SELECT e.bin, e.lo, e.hi, coalesce(c.n, 0) AS n FROM edges e LEFT JOIN counts c USING (bin)
