SELECT 1 AS position, 'row_no' AS "column", 'bigint' AS dtype, count(row_no) AS n_non_null, count(*) AS n_rows, 7 AS n_columns FROM tweet_corpus
UNION ALL SELECT 2, 'count', 'int', count("count"), count(*), 7 FROM tweet_corpus
UNION ALL SELECT 3, 'hate_speech', 'int', count(hate_speech), count(*), 7 FROM tweet_corpus
UNION ALL SELECT 4, 'offensive_language', 'int', count(offensive_language), count(*), 7 FROM tweet_corpus
UNION ALL SELECT 5, 'neither', 'int', count(neither), count(*), 7 FROM tweet_corpus
UNION ALL SELECT 6, 'class', 'int', count("class"), count(*), 7 FROM tweet_corpus
UNION ALL SELECT 7, 'tweet', 'string', count(tweet), count(*), 7 FROM tweet_corpus
