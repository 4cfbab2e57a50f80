-- Distinct incoming posts scored by the naive Bayes chain fitted on the corpus.
, posts AS (SELECT DISTINCT post_id, account_id, posted_at, received_at, lang, reply_to, text FROM incoming_posts),
post_tokens AS (
    SELECT post_id, list_filter(string_split({{clean(text)}}, ' '), lambda t: NOT list_contains({{stop_words}}, lower(t))) AS ft
    FROM posts
),
post_terms AS (
    SELECT post_id, term, count(*) AS n FROM (SELECT post_id, unnest(ft) AS term FROM post_tokens) GROUP BY post_id, term
),
post_long AS (SELECT t.post_id, i.idx, t.n AS cnt, t.n * i.idf AS value FROM post_terms t JOIN idf i USING (term)),
post_dot AS (
    SELECT p.post_id, n.label AS c, sum(p.value * n.log_likelihood ORDER BY p.idx) AS dot
    FROM post_long p JOIN nb n ON n.idx = p.idx GROUP BY p.post_id, n.label
),
post_raw AS (
    SELECT p.*, prior0.p + coalesce(d0.dot, 0.0) AS raw_0, prior1.p + coalesce(d1.dot, 0.0) AS raw_1
    FROM posts p CROSS JOIN prior0 CROSS JOIN prior1
    LEFT JOIN post_dot d0 ON d0.post_id = p.post_id AND d0.c = 0
    LEFT JOIN post_dot d1 ON d1.post_id = p.post_id AND d1.c = 1
),
scored_posts AS (
    SELECT post_id, account_id, posted_at, received_at, lang, reply_to, text,
           CASE WHEN raw_1 >= raw_0 THEN 1.0 / (1.0 + exp(raw_0 - raw_1))
                ELSE exp(raw_1 - raw_0) / (1.0 + exp(raw_1 - raw_0)) END AS score,
           CAST(raw_1 > raw_0 AS INTEGER) AS prediction,
           (epoch_us(received_at) - epoch_us(posted_at)) / 1e6 AS lag
    FROM post_raw
)
