-- Distinct conversation rows scored by the naive Bayes chain fitted on the corpus.
, turns AS (SELECT DISTINCT conv_id, turn, role, text FROM conversations),
turn_ids AS (SELECT *, row_number() OVER () AS tid FROM turns),
turn_terms AS (
    SELECT tid, term, count(*) AS n FROM (
        SELECT tid, unnest(list_filter(string_split({{clean(text)}}, ' '), lambda t: NOT list_contains({{stop_words}}, lower(t)))) AS term
        FROM turn_ids
    ) GROUP BY tid, term
),
turn_long AS (SELECT t.tid, i.idx, t.n * i.idf AS value FROM turn_terms t JOIN idf i USING (term)),
turn_dot AS (
    SELECT p.tid, n.label AS c, sum(p.value * n.log_likelihood ORDER BY p.idx) AS dot
    FROM turn_long p JOIN nb n ON n.idx = p.idx GROUP BY p.tid, n.label
),
turn_raw AS (
    SELECT t.*, prior0.p + coalesce(d0.dot, 0.0) AS raw_0, prior1.p + coalesce(d1.dot, 0.0) AS raw_1
    FROM turn_ids t CROSS JOIN prior0 CROSS JOIN prior1
    LEFT JOIN turn_dot d0 ON d0.tid = t.tid AND d0.c = 0
    LEFT JOIN turn_dot d1 ON d1.tid = t.tid AND d1.c = 1
)
