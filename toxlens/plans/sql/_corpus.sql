-- The labelled corpus, one row per export line number.
WITH corpus AS (
    SELECT DISTINCT row_no, "count", hate_speech, offensive_language, neither, "class", tweet FROM tweet_corpus
)
