-- Cleaned stage table and labelled documents.
, cleaned AS (
    SELECT *, {{clean(tweet)}} AS clean_text FROM corpus
),
stage AS (
    SELECT *,
           string_split(clean_text, ' ') AS tokens,
           list_filter(string_split(clean_text, ' '), lambda t: NOT list_contains({{stop_words}}, lower(t))) AS filtered_tokens,
           CAST("class" = 0 AS INTEGER) AS label
    FROM cleaned
    WHERE clean_text <> ''
),
docs AS (
    SELECT row_no, clean_text, filtered_tokens, label FROM stage WHERE label IS NOT NULL
)
