-- uses: _corpus _cleaning
, words AS (SELECT unnest(list_filter(string_split({{profile(tweet)}}, ' '), lambda t: t <> '')) AS term FROM corpus),
freq AS (SELECT term, count(*) AS n FROM words GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank, term, n
FROM freq QUALIFY row_number() OVER (ORDER BY n DESC, term) <= 20
