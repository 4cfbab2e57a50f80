from __future__ import annotations

import corpus_pipeline as pipeline
from tests.llm.invented import prose


def test_good_documents_stay_and_bad_ones_go(spark, sf001):
    left = {r.doc_id for r in pipeline.run(spark, sf001).select("doc_id").collect()}
    labels = spark.read.parquet(f"{sf001}/labels.parquet").collect()
    bad = [r.doc_id for r in labels if r.quality == 0]
    good = [r.doc_id for r in labels if r.quality == 1]
    assert sum(i in left for i in bad) < 0.4 * len(bad)
    assert sum(i in left for i in good) > 0.6 * len(good)


def test_stages_bear_odd_rows_and_keep_the_columns(spark, sf0001):
    shared = prose(2, 60)
    rows = [(1, None), (2, ""), (None, prose(3, 80)), (4, prose(4, 200)), (5, prose(4, 200)), (6, shared + prose(6, 99)), (7, prose(7, 99) + shared)]
    docs = spark.createDataFrame([(*r, "en", "s", 1, 5) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, items int")
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes, name
        kept.collect()
        assert stage(spark, docs.limit(0), sf0001).collect() == [], name
    dropped = {r.doc_id for r in docs.collect()} - {r.doc_id for r in dict(pipeline.STAGES)["near duplicates"](spark, docs, sf0001).collect()}
    assert dropped == {5}
    texts = {r.doc_id: r for r in dict(pipeline.STAGES)["repeated passages"](spark, docs, sf0001).collect()}
    assert shared[:200] not in texts[6].text and len(texts[6].text) == texts[6].n_chars
    assert 4 not in texts and texts[1].text is None


def test_texts_of_any_script_keep_what_is_their_own(spark, sf0001):
    # Made-up word lists; the footer is the shared passage.
    own = {1: "Первый текст", 2: "Δεύτερο κείμενο", 3: "نص ثالث", 4: "第四篇文章"}
    footer = "\n" + "Общий нижний колонтитул всех страниц. " * 9
    rows = [*((i, t + footer) for i, t in own.items()), (5, "...!" + footer)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in pipeline.remove_repeated_passages(spark, docs, sf0001).collect()} == own


def test_repeated_rows_stay_once(spark, sf0001):
    long, short, other = prose(11, 90), prose(12, 9), prose(13, 90)
    rows = [(1, long), (1, long), (2, short), (2, short), (None, other), (3, other), (None, prose(14, 90)), (None, prose(14, 90)), (4, long), (4, prose(15, 90))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = pipeline.keep_one_of_each_group(spark, docs, sf0001)
    left = pipeline.remove_repeated_passages(spark, once, sf0001).collect()
    want = [(1, long), (2, short), (3, other), (None, prose(14, 90)), (4, prose(15, 90))]
    assert sorted(map(tuple, left), key=str) == sorted(want, key=str)
