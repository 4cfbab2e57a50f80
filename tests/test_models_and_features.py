"""Features and naive Bayes on a four-document example worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from toxlens.operators import features as FE
from toxlens.operators import models as M
from toxlens.operators import sampling as S

DOCS = [
    (1, 1, ["bad", "bad", "day"]),
    (2, 0, ["good", "day"]),
    (3, 0, ["good", "good", "day"]),
    (4, 0, ["bad", "good", "day", "rare"]),
]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(DOCS, "row_no long, label int, filtered_tokens array<string>")


def test_vocabulary_idf_and_naive_bayes(spark, docs):
    vocab = FE.fit_vocabulary(docs, min_df=2)
    assert [(r.idx, r.term, r.tf, r.df) for r in vocab.orderBy("idx").collect()] == [
        (0, "day", 4, 4), (1, "good", 4, 3), (2, "bad", 3, 2)
    ]
    terms = FE.vocabulary_terms(vocab)
    cv = FE.count_vectorizer(terms)
    idf = FE.fit_idf(cv.transform(docs))
    table = {r.term: r.idf for r in FE.idf_table(spark, idf, terms).collect()}
    assert table["day"] == pytest.approx(0.0, abs=1e-12)
    assert table["good"] == pytest.approx(math.log(5 / 4))
    assert table["bad"] == pytest.approx(math.log(5 / 3))

    weights = S.label_weights(docs)
    assert {r.label: r.class_weight for r in weights.collect()} == pytest.approx({1: 2.0, 0: 2 / 3})
    train = idf.transform(cv.transform(S.with_class_weights(docs, weights)))
    nb = M.fit_naive_bayes(train)
    theta = nb.theta.toArray()
    assert theta[0] == pytest.approx([-1.370063, -0.903159, -1.076983], abs=1e-6)
    assert theta[1] == pytest.approx([-1.618061, -1.618061, -0.505118], abs=1e-6)
    assert nb.pi.toArray() == pytest.approx([math.log(0.5)] * 2)
    scored = nb.transform(train).select("row_no", vector_to_array("probability")[1].alias("p"), "prediction")
    got = {r.row_no: (r.p, r.prediction) for r in scored.collect()}
    want = {1: (0.642044, 1), 2: (0.460203, 0), 3: (0.420907, 0), 4: (0.533101, 1)}
    for k, (p, y) in want.items():
        assert got[k][0] == pytest.approx(p, abs=1e-6)
        assert got[k][1] == y


def test_long_form_keeps_zero_vectors(spark):
    df = spark.createDataFrame([(1, ["x", "y"]), (2, ["q"]), (3, [""])], "row_no long, t array<string>")
    cv = FE.count_vectorizer(["x", "y"], tokens="t")
    rows = FE.vector_entries(cv.transform(df), "raw_features", ["row_no"]).collect()
    by = sorted((r.row_no, r.idx, r.value) for r in rows)
    assert by == [(1, 0, 1.0), (1, 1, 1.0), (2, None, None), (3, None, None)]


def test_logistic_objective_is_minimal(spark, docs):
    """The fitted coefficients minimise the weighted, standardised L2 objective
    to within 1e-4 (relative): nudging any coefficient does not lower it more."""
    vocab = FE.fit_vocabulary(docs, min_df=1)
    terms = FE.vocabulary_terms(vocab)
    cv = FE.count_vectorizer(terms)
    idf = FE.fit_idf(cv.transform(docs))
    train = idf.transform(cv.transform(S.with_class_weights(docs, S.label_weights(docs))))
    model = M.fit_logistic(train, reg=0.01)
    rows = train.select(vector_to_array("features").alias("x"), "label", "class_weight").collect()
    xs = [r.x for r in rows]
    ws = [r.class_weight for r in rows]
    ys = [r.label for r in rows]
    wsum = sum(ws)
    nfeat = len(terms)
    means = [sum(w * x[j] for w, x in zip(ws, xs)) / wsum for j in range(nfeat)]
    denom = wsum - sum(w * w for w in ws) / wsum
    var = [sum(w * (x[j] - means[j]) ** 2 for w, x in zip(ws, xs)) / denom for j in range(nfeat)]

    def objective(b, b0):
        loss = 0.0
        for w, x, y in zip(ws, xs, ys):
            m = sum(bj * xj for bj, xj in zip(b, x)) + b0
            loss += w * (math.log1p(math.exp(m)) - y * m)
        return loss / wsum + 0.005 * sum(v * bj * bj for v, bj in zip(var, b))

    b = list(model.coefficients.toArray())
    b0 = model.intercept
    best = objective(b, b0)
    for j in range(nfeat):
        for d in (1e-3, -1e-3):
            nb = list(b)
            nb[j] += d
            assert objective(nb, b0) >= best * (1 - 1e-4)
    assert objective(b, b0 + 1e-3) >= best * (1 - 1e-4)


def test_save_and_load_any_model(spark, docs, scratch_dir):
    from toxlens.sources.models import load_model, save_model

    cv = FE.count_vectorizer(["bad", "good"])
    idf = FE.fit_idf(cv.transform(docs))
    train = idf.transform(cv.transform(S.with_class_weights(docs, S.label_weights(docs))))
    nb = M.fit_naive_bayes(train)
    for name, model in (("cv", cv), ("idf", idf), ("nb", nb)):
        save_model(model, f"{scratch_dir}/{name}")
        back = load_model(spark, f"{scratch_dir}/{name}")
        assert type(back) is type(model)
    again = load_model(spark, f"{scratch_dir}/nb").transform(train).select("probability").collect()
    assert again == nb.transform(train).select("probability").collect()


def test_idf_from_counts_equals_fitted_idf(spark, docs):
    vocab = FE.fit_vocabulary(docs, min_df=1)
    cv = FE.count_vectorizer(FE.vocabulary_terms(vocab))
    counted = cv.transform(docs)
    fitted = FE.fit_idf(counted).transform(counted).select("row_no", "features").orderBy("row_no").collect()
    scaler = FE.idf_scaler(FE.idf_from_counts(vocab, docs.count()))
    built = scaler.transform(counted).select("row_no", "features").orderBy("row_no").collect()
    for a, b in zip(fitted, built):
        assert a.features.toArray() == pytest.approx(b.features.toArray(), rel=1e-12, abs=1e-15)
        assert list(a.features.indices) == list(b.features.indices)


def test_naive_bayes_gives_a_missing_label_its_rows(spark, docs):
    cv = FE.count_vectorizer(["bad", "good"])
    only_negative = docs.where("label = 0").withColumn("class_weight", F.lit(0.5))
    train = cv.transform(only_negative).withColumnRenamed("raw_features", "features")
    model = M.fit_naive_bayes(train)
    # Three documents of weight 0.5 hold "bad" once and "good" four times.
    assert model.pi.toArray() == pytest.approx([math.log(2.5 / 3.5), math.log(1 / 3.5)])
    assert model.theta.toArray()[0] == pytest.approx([math.log(1.5 / 4.5), math.log(3 / 4.5)])
    assert model.theta.toArray()[1] == pytest.approx([math.log(1 / 2)] * 2)
    assert {r.label for r in M.naive_bayes_summary(spark, model).collect()} == {0, 1}
    assert M.naive_bayes_parameters(spark, model, ["bad", "good"]).count() == 4


def test_logistic_summary_and_top_terms(spark, docs):
    cv = FE.count_vectorizer(["bad", "good"])
    train = cv.transform(docs.withColumn("class_weight", F.lit(1.0))).withColumnRenamed("raw_features", "features")
    model = M.fit_logistic(train)
    rows = {(r.metric, r.step): r.value for r in M.logistic_summary(spark, model).collect()}
    assert rows["n_features", None] == 2 and rows["intercept", None] == pytest.approx(model.intercept)
    history = [v for (metric, _), v in sorted(rows.items(), key=lambda r: r[0][1] or 0) if metric == "objective"]
    assert history == sorted(history, reverse=True) and rows["history_length", None] == rows["iterations", None] + 1
    # The one positive document holds "bad" twice, more than any other.
    assert rows["training_auc", None] == 1.0
    top = M.top_coefficients(M.logistic_coefficients(spark, model, ["bad", "good"]), 1).collect()
    assert [(r["rank"], r.term) for r in top] == [(1, "bad")]


def test_margin_is_the_dot_product(spark, docs):
    vectors = FE.count_vectorizer(["bad", "good"]).transform(docs).withColumnRenamed("raw_features", "features")
    got = {r.row_no: (r.margin, r.prediction) for r in M.score_with_coefficients(vectors, [1.5, -1.0], 0.25).collect()}
    assert got == {1: (3.25, 1), 2: (-0.75, 0), 3: (-1.75, 0), 4: (0.75, 1)}
