"""Corpus preparation: the cleaned stage table, quarantine reasons, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxlens.functions import text as T


def with_clean_text(df: DataFrame, text: str = "tweet", out: str = "clean_text") -> DataFrame:
    """Add the model-side cleaned text of ``text`` as ``out``."""
    return df.withColumn(out, T.clean_text(text))


def keep_non_empty(df: DataFrame, clean: str = "clean_text") -> DataFrame:
    """Rows whose cleaned text still holds a word.

    The cleaned text is wrapped in a one-element array that is emptied when
    the text is empty and exploded with ``explode_outer``; the filter then
    tests the generated column, which Spark cannot push below the generator.
    A plain ``where`` on the aliased column (or a non-outer ``explode``, for
    which Spark infers a size filter) would be pushed below the projection
    and evaluate the four regular expressions twice.
    """
    kept = F.filter(F.array(F.col(clean)), lambda t: t != F.lit(""))
    cols = [c for c in df.columns if c != clean]
    return (
        df.select(*cols, F.explode_outer(kept).alias(clean))
        .where(F.col(clean).isNotNull())
        .select(*df.columns)
    )


def preprocess_corpus(
    corpus: DataFrame,
    text: str = "tweet",
    cls: str = "class",
    positive: int = 0,
    stop_words: list[str] | None = None,
) -> DataFrame:
    """Cleaned stage table: raw columns + clean_text, tokens, filtered_tokens, label.

    Rows whose cleaned text is empty are dropped before stop-word removal, so
    a post of only stop words stays with an empty ``filtered_tokens``. The
    label is 1 for the ``positive`` class, 0 for any other and null for a null
    class. All of it is one narrow projection: no shuffle.
    """
    raw = corpus.columns
    cleaned = keep_non_empty(with_clean_text(corpus, text))
    return cleaned.select(
        *raw,
        "clean_text",
        T.tokenize("clean_text").alias("tokens"),
        T.remove_stop_words(T.tokenize("clean_text"), stop_words).alias("filtered_tokens"),
        T.binarize_label(cls, positive).alias("label"),
    )


def quarantine_reason(cls: str = "class", text: str = "tweet", valid_classes=(0, 1, 2)) -> F.Column:
    """The first problem that keeps a corpus line out of training, else 'ok'."""
    return (
        F.when(F.col(cls).isNull(), F.lit("null_class"))
        .when(~F.col(cls).isin(list(valid_classes)), F.lit("bad_class"))
        .when(F.col(text).isNull(), F.lit("null_text"))
        .when(T.clean_text(text) == F.lit(""), F.lit("empty_text"))
        .otherwise(F.lit("ok"))
    )


def duplicate_texts(docs: DataFrame, key: str = "row_no", clean: str = "clean_text", label: str = "label") -> DataFrame:
    """Cleaned texts held by two or more rows, with how many binary labels they carry.

    One aggregation by text (the label count is two ``bool_or`` flags, so it
    combines map-side unlike a distinct count); its partial step runs map-side, so a text shared
    by a third of all rows is counted per partition before the shuffle.
    """
    has0 = F.coalesce(F.bool_or(F.col(label) == 0), F.lit(False)).cast("long")
    has1 = F.coalesce(F.bool_or(F.col(label) == 1), F.lit(False)).cast("long")
    return (
        docs.groupBy(clean)
        .agg(F.count(F.lit(1)).alias("n_rows"), (has0 + has1).alias("n_labels"), F.min(key).alias("first_row_no"))
        .where(F.col("n_rows") >= 2)
    )


def annotator_agreement(corpus: DataFrame, cls: str = "class") -> DataFrame:
    """Per stored class: how strongly the annotators agreed, and how many
    lines carry inconsistent votes.

    ``agreement`` is the share of a line's annotators who voted for its
    stored class; ``n_vote_gap`` counts lines whose three vote columns sum to
    less than ``count``; ``n_not_majority`` counts lines whose stored class
    is not (one of) the most-voted classes. One aggregation by class.
    """
    votes = F.array(F.col("hate_speech"), F.col("offensive_language"), F.col("neither"))
    own = F.when(F.col(cls).isin(0, 1, 2), F.element_at(votes, F.col(cls) + 1))
    share = F.try_divide(own.cast("double"), F.col("count").cast("double"))
    total = F.col("hate_speech") + F.col("offensive_language") + F.col("neither")
    return corpus.groupBy(cls).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(share).alias("agreement"),
        F.count_if(total < F.col("count")).alias("n_vote_gap"),
        F.count_if(own < F.array_max(votes)).alias("n_not_majority"),
    )
