-- uses: _corpus _cleaning
SELECT clean_text, count(*) AS n_rows, count(DISTINCT CAST("class" = 0 AS INTEGER)) AS n_labels, min(row_no) AS first_row_no
FROM cleaned WHERE clean_text <> '' GROUP BY clean_text HAVING count(*) >= 2
