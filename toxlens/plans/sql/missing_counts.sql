SELECT 'row_no' AS "column", count(*) - count(row_no) AS n_missing FROM tweet_corpus
UNION ALL SELECT 'count', count(*) - count("count") FROM tweet_corpus
UNION ALL SELECT 'hate_speech', count(*) - count(hate_speech) FROM tweet_corpus
UNION ALL SELECT 'offensive_language', count(*) - count(offensive_language) FROM tweet_corpus
UNION ALL SELECT 'neither', count(*) - count(neither) FROM tweet_corpus
UNION ALL SELECT 'class', count(*) - count("class") FROM tweet_corpus
UNION ALL SELECT 'tweet', count(*) - count(tweet) FROM tweet_corpus
