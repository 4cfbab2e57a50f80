-- uses: _corpus _cleaning _lengths
SELECT 'n_chars' AS measure, count(n_chars) AS n, avg(n_chars) AS mean, stddev_samp(n_chars) AS std, min(n_chars) AS min,
       quantile_cont(n_chars, 0.25) AS q25, quantile_cont(n_chars, 0.5) AS q50, quantile_cont(n_chars, 0.75) AS q75, max(n_chars) AS max
FROM lengths
UNION ALL
SELECT 'n_words', count(n_words), avg(n_words), stddev_samp(n_words), min(n_words),
       quantile_cont(n_words, 0.25), quantile_cont(n_words, 0.5), quantile_cont(n_words, 0.75), max(n_words)
FROM lengths
