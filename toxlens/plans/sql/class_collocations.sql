-- uses: _corpus _cleaning
, lw AS (
    SELECT row_no, CAST("class" = 0 AS INTEGER) AS label,
           list_filter(string_split({{profile(tweet)}}, ' '), lambda t: t <> '' AND NOT list_contains({{stop_words}}, lower(t))) AS w
    FROM corpus WHERE "class" IS NOT NULL AND tweet IS NOT NULL
),
uni AS (SELECT label, w1 AS w, count(*) AS c FROM (SELECT label, unnest(w) AS w1 FROM lw) GROUP BY label, w1),
tot AS (SELECT label, sum(c) AS big_n FROM uni GROUP BY label),
pos AS (SELECT label, w, unnest(generate_series(1, len(w) - 1)) AS i FROM lw WHERE len(w) >= 2),
bi AS (SELECT label, w[i] AS w1, w[i + 1] AS w2, count(*) AS c12 FROM pos GROUP BY label, w[i], w[i + 1]),
j AS (
    SELECT b.label, b.w1, b.w2, CAST(b.c12 AS DOUBLE) AS k12, CAST(u1.c AS DOUBLE) AS c1, CAST(u2.c AS DOUBLE) AS c2,
           CAST(t.big_n AS DOUBLE) AS nn
    FROM bi b JOIN uni u1 ON u1.label = b.label AND u1.w = b.w1 JOIN uni u2 ON u2.label = b.label AND u2.w = b.w2
    JOIN tot t ON t.label = b.label
),
p AS (
    SELECT *, c2 / nn AS p0, k12 / c1 AS p1, CASE WHEN nn - c1 <> 0 THEN (c2 - k12) / (nn - c1) END AS p2 FROM j
),
ll AS (
    SELECT *,
        (CASE WHEN k12 = 0 THEN 0 ELSE k12 * ln(p0) END) + (CASE WHEN c1 - k12 = 0 THEN 0 ELSE (c1 - k12) * ln(1 - p0) END) AS l1,
        (CASE WHEN c2 - k12 = 0 THEN 0 ELSE (c2 - k12) * ln(p0) END)
          + (CASE WHEN (nn - c1) - (c2 - k12) = 0 THEN 0 ELSE ((nn - c1) - (c2 - k12)) * ln(1 - p0) END) AS l2,
        (CASE WHEN k12 = 0 THEN 0 ELSE k12 * ln(p1) END) + (CASE WHEN c1 - k12 = 0 THEN 0 ELSE (c1 - k12) * ln(1 - p1) END) AS l3,
        (CASE WHEN c2 - k12 = 0 THEN 0 ELSE (c2 - k12) * ln(p2) END)
          + (CASE WHEN (nn - c1) - (c2 - k12) = 0 THEN 0 ELSE ((nn - c1) - (c2 - k12)) * ln(1 - p2) END) AS l4
    FROM p
)
SELECT label, w1, w2, CAST(k12 AS BIGINT) AS n, -2 * (l1 + l2 - l3 - l4) AS score
FROM ll WHERE -2 * (l1 + l2 - l3 - l4) > 30
