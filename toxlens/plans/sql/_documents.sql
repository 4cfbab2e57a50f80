-- The general document table with its toxicity labels, shaped like the corpus:
-- class 0 when toxic, 1 when of low quality, else 2, null when unlabelled.
WITH corpus AS (
    SELECT d.doc_id AS row_no, CAST(NULL AS INTEGER) AS "count", CAST(NULL AS INTEGER) AS hate_speech,
           CAST(NULL AS INTEGER) AS offensive_language, CAST(NULL AS INTEGER) AS neither,
           CAST(CASE WHEN l.toxic IS NULL THEN NULL WHEN l.toxic = 1 THEN 0 WHEN l.quality = 0 THEN 1 ELSE 2 END AS INTEGER) AS "class",
           d.text AS tweet
    FROM documents d JOIN labels l ON l.doc_id = d.doc_id
)
