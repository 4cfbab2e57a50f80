-- uses: _corpus _cleaning
SELECT row_no,
       CASE WHEN "class" IS NULL THEN 'null_class'
            WHEN "class" NOT IN (0, 1, 2) THEN 'bad_class'
            WHEN tweet IS NULL THEN 'null_text'
            WHEN clean_text = '' THEN 'empty_text'
            ELSE 'ok' END AS reason
FROM cleaned
