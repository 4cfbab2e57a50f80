"""Physical plans: no Python evaluation, and the expected shuffles."""

from __future__ import annotations

import datetime as dt

from toxlens.operators import corpus as C
from toxlens.operators import features as FE
from toxlens.plans import inference
from toxlens.plans.flow import get_flow
from toxlens.sources import tables


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_preprocessing_stays_in_the_jvm(spark, sf0001):
    plan = physical(C.preprocess_corpus(tables.read_corpus(spark, sf0001)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in plan
    assert plan.count("Exchange") == 1


def test_scoring_chain_stays_in_the_jvm(spark, sf0001):
    posts = tables.read_posts(spark, sf0001)
    plan = physical(inference.score_posts(spark, sf0001, posts))
    for node in ("BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


def test_vocabulary_is_one_aggregation_by_term(spark, sf0001):
    docs = get_flow(spark, sf0001).documents()
    plan = physical(FE.term_document_counts(docs))
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan


def test_pruned_scan(spark, sf0001):
    df = tables.read_corpus(spark, sf0001, "class")
    plan = physical(df)
    assert "ReadSchema: struct<row_no:bigint,class:int>" in plan


def test_split_is_one_comparison_per_row(spark, sf0001):
    from toxlens.operators import sampling as S

    plan = physical(S.with_training_flag(get_flow(spark, sf0001).documents()))
    assert "Exchange" not in plan and "Window" not in plan and "Join" not in plan


def test_time_filter_reaches_the_posts_scan(spark, sf0001):
    since = dt.datetime(2026, 10, 30, tzinfo=dt.timezone.utc)
    plan = physical(tables.read_posts(spark, sf0001, since=since))
    assert "GreaterThanOrEqual(posted_at" in plan


def test_vocabulary_top_k_is_bounded(spark, sf0001):
    docs = get_flow(spark, sf0001).documents()
    plan = physical(FE.fit_vocabulary(docs))
    assert "TakeOrderedAndProject(limit=20000" in plan
