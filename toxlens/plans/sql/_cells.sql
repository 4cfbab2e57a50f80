, cells AS (
    SELECT CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS DOUBLE) AS tp,
           CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS DOUBLE) AS tn,
           CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS DOUBLE) AS fp,
           CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS DOUBLE) AS fn
    FROM nb_test
)
