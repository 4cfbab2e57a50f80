-- uses: _corpus _cleaning
, words AS (SELECT unnest(list_filter(string_split({{profile(tweet)}}, ' '), lambda t: t <> '')) AS term FROM corpus)
SELECT term, count(*) AS n FROM words GROUP BY term
