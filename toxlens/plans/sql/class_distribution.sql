-- uses: _corpus _cleaning
, per AS (SELECT "class", count(*) AS n FROM corpus GROUP BY "class")
SELECT per."class", cn.class_name, CAST(per."class" = 0 AS INTEGER) AS label, per.n,
       per.n / (SELECT count(*) FROM corpus) AS share
FROM per LEFT JOIN class_names cn ON cn."class" = per."class"
