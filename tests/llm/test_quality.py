from __future__ import annotations

import itertools
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.invented import documents, odd_documents, prose
from toxlens.llm import quality_classifier as classifier
from toxlens.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text: str) -> tuple:
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = text.split("\n")
    repeated = sum(1 for i, line in enumerate(lines) if WORD.search(line) and line in lines[:i])
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_rule_counts_by_plain_counting():
    texts = [t or "" for _, t in odd_documents()] + ["a b c a b c\na b\n \na b", "x x x x", "#a |b\n\n#a |b"]
    assert [rules.rule_counts(t) for t in texts] == [counted(t) for t in texts]


def test_viterbi_finds_the_best_of_all_label_sequences():
    pick = np.random.default_rng(1)
    for _ in range(40):
        field = rules.LineField(pick.normal(size=rules.FEATURES), pick.normal(size=(2, 2)))
        features = pick.normal(size=(6, rules.FEATURES))
        scores = features @ field.weights
        value = lambda y: sum(s for s, one in zip(scores, y) if one) + sum(field.steps[a, b] for a, b in zip(y, y[1:]))
        assert tuple(field.labels(features)) == max(itertools.product((0, 1), repeat=6), key=value)


def labelled_texts(count: int) -> tuple[list[str], list[int]]:
    """Invented prose (good) and the same full of symbols, shouting or repeats (bad)."""
    spoil = [lambda t: t.replace(" ", "### "), lambda t: t.upper().replace(" ", "!! "), lambda t: " ".join(w for w in t.split()[:9] for _ in range(9))]
    texts = [prose(k, 90) if k % 2 else spoil[k // 2 % 3](prose(k, 90)) for k in range(count)]
    return texts, [k % 2 for k in range(count)]


def test_line_field_keeps_prose_and_drops_spoilt_texts(spark):
    field = rules.fit_line_field(*labelled_texts(120))
    texts, good = labelled_texts(180)
    rows = rules.apply_quality_rules(documents(spark, list(enumerate(texts))), field).collect()
    assert np.mean([r.kept == bool(good[r.doc_id]) for r in rows]) > 0.97
    odd = {r.doc_id: r for r in rules.apply_quality_rules(documents(spark), field).collect()}
    assert odd[1].base_failed and not odd[1].kept and odd[1].n_words == 0
    assert odd[11].base_failed and odd[11].n_repeat_words == 18000
    assert odd[6].kept


def test_untrained_field_takes_every_line_for_content():
    field = rules.fit_line_field([], [])
    assert field.labels(rules.line_features("a b\nc")[1]) == [1, 1] and field.labels(rules.line_features("")[1]) == []


def test_ftrl_held_out_accuracy_and_odd_texts():
    texts, good = labelled_texts(400)
    model = classifier.fit_ftrl(texts[:200], good[:200])
    assert np.mean([(model.score(t) >= 0.5) == y for t, y in zip(texts[200:], good[200:])]) > 0.97
    assert all(0 <= model.score(t) <= 1 for _, t in odd_documents())
    assert classifier.fit_ftrl([], []).score("any text") == 0.5


def test_ftrl_by_the_plain_update_rule():
    texts, good = labelled_texts(12)
    alpha, beta, l1, l2, bits = 0.5, 1.0, 0.01, 0.1, 10
    z, n = Counter(), Counter()

    def weight(i):
        shrink, ridge = (0, 0) if i == "intercept" else (l1, l2)
        return 0 if abs(z[i]) <= shrink else (np.sign(z[i]) * shrink - z[i]) / ((beta + n[i] ** 0.5) / alpha + ridge)

    for text, label in list(zip(texts, good)) * 3:
        at, values = classifier.ngram_features(text, bits)
        x = dict(zip(at.tolist(), values.tolist())) | {"intercept": 1.0}
        w = {i: weight(i) for i in x}
        error = 1 / (1 + np.exp(-sum(w[i] * x[i] for i in x))) - label
        for i in x:
            g = error * x[i]
            z[i] += g - ((n[i] + g * g) ** 0.5 - n[i] ** 0.5) / alpha * w[i]
            n[i] += g * g
    model = classifier.fit_ftrl(texts, good, bits=bits, epochs=3, alpha=alpha, beta=beta, l1=l1, l2=l2)
    assert np.allclose(model.weights, [weight(i) for i in range(1 << bits)], atol=1e-5) and np.isclose(model.intercept, weight("intercept"))


def test_repeated_ids_and_long_texts_do_not_enlarge_the_sample(spark):
    docs = documents(spark, [(k % 5, "x" * 100 * (k % 5 + 1)) for k in range(500)])
    labels = spark.createDataFrame([(k % 5, 1) for k in range(50)], "doc_id long, quality int")
    inside = [k for k in range(5) if zlib.crc32(str(k).encode()) % 3 != 1]
    assert sorted(map(len, classifier.labelled_sample(docs, labels, "quality", 1000)[0])) == [100 * (k + 1) for k in inside]
    assert sum(map(len, classifier.labelled_sample(docs, labels, "quality", 1000, sample_bytes=600)[0])) <= 600


def test_labels_of_the_held_out_fold_are_never_read(spark):
    texts, good = labelled_texts(90)
    docs = documents(spark, list(enumerate(texts)))
    labels = spark.createDataFrame([*enumerate(good), (None, 1), (3, None)], "doc_id long, quality int")
    sample, _ = classifier.labelled_sample(docs, labels, "quality", sample_rows=1000)
    inside = [t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 3 != 1]
    assert sorted(sample) == sorted(inside)
    assert len(classifier.labelled_sample(docs, labels, "quality", sample_rows=7)[0]) == 7
    scored = classifier.score_quality(docs, classifier.train_quality_model(docs, labels))
    assert scored.columns == ["doc_id", "text", "node", "content", "ranges", "place", "score"]
    assert scored.count() == 90


@pytest.mark.parametrize("run", [lambda d: classifier.score_quality(d, classifier.fit_ftrl([], [])), lambda d: rules.apply_quality_rules(d, rules.fit_line_field([], []))])
def test_empty_table(spark, run):
    assert run(documents(spark, [])).collect() == []
