-- uses: _corpus
SELECT "class", count(*) AS n,
       avg(CASE WHEN "count" <> 0 THEN CAST(CASE "class" WHEN 0 THEN hate_speech WHEN 1 THEN offensive_language
                                                      WHEN 2 THEN neither END AS DOUBLE) / "count" END) AS agreement,
       count(*) FILTER (WHERE hate_speech + offensive_language + neither < "count") AS n_vote_gap,
       count(*) FILTER (WHERE CASE "class" WHEN 0 THEN hate_speech WHEN 1 THEN offensive_language WHEN 2 THEN neither END
                              < greatest(hate_speech, offensive_language, neither)) AS n_not_majority
FROM corpus GROUP BY "class"
