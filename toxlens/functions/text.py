"""Column expressions for post text: cleaning, tokens, stop words, lengths.

Every function here takes and returns a ``Column`` built only from Spark's
built-in functions, so the work stays inside the JVM (whole-stage codegen
where Spark supports it) and can be used in ``select``, ``where``, a
``SQLTransformer`` statement or a streaming query alike.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body of a regex character class matching Unicode white space the way
# Python's ``str.isspace`` does: tab, line feed, vertical tab, form feed,
# carriage return, the four information separators, next line, and every
# Unicode separator (spaces, line and paragraph separators, no-break space).
WHITESPACE_CLASS = r"\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}"

# A link starting with "http" or "www" runs to the next white space.
HTTP_LINK = rf"http[^{WHITESPACE_CLASS}]+"
WWW_LINK = rf"www[^{WHITESPACE_CLASS}]+"
# A mention is "@" followed by Unicode letters, digits or underscores.
MENTION = r"@[\p{L}\p{N}_]+"
# One maximal run of non-white-space characters.
WORD_RUN = rf"[^{WHITESPACE_CLASS}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str) -> Column:
    """Model-side cleaner: lower-case ASCII words separated by single spaces.

    Null becomes ``""``; the text is lower-cased first; links (``http…`` and
    ``www…``), mentions and hash signs become spaces, one rule after another;
    every run of characters other than ``a``–``z`` becomes one space; the
    result is trimmed. The patterns are unanchored, so ``awwww so`` loses its
    ``www…`` tail, and accented letters split words.
    """
    t = F.lower(F.coalesce(_col(text), F.lit("")))
    t = F.regexp_replace(t, HTTP_LINK, " ")
    t = F.regexp_replace(t, WWW_LINK, " ")
    t = F.regexp_replace(t, MENTION, " ")
    # Hash signs are outside a-z, so the next rule already turns them (with
    # their neighbouring non-letters) into one space: no separate pass.
    t = F.regexp_replace(t, "[^a-z]+", " ")
    return F.trim(t)


def clean_text_profile(text: Column | str) -> Column:
    """Profiling cleaner used for word counts and word clouds.

    Unlike :func:`clean_text` the removals are case-sensitive and come before
    lower-casing (an upper-case ``HTTP://X.CO`` survives as words), and hash
    signs are deleted rather than spaced (``foo#bar`` gives ``foobar``).
    Null stays null.
    """
    t = _col(text)
    t = F.regexp_replace(t, HTTP_LINK, " ")
    t = F.regexp_replace(t, WWW_LINK, " ")
    t = F.regexp_replace(t, MENTION, " ")
    t = F.regexp_replace(t, "#", "")
    t = F.regexp_replace(t, "[^a-zA-Z]+", " ")
    return F.trim(F.lower(t))


def tokenize(clean: Column | str) -> Column:
    """Split cleaned text at single spaces; ``""`` gives ``[""]``."""
    return F.split(_col(clean), " ")


@lru_cache(maxsize=None)
def english_stop_words() -> tuple[str, ...]:
    """Spark ML's default English stop-word list (181 words)."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def remove_stop_words(tokens: Column | str, words: list[str] | tuple[str, ...] | None = None) -> Column:
    """Drop stop words, ignoring case, keeping order and repeats of the rest.

    The empty-string token is not a stop word. ``array_except`` is not used
    because it would also drop repeated words.
    """
    stop = [w.lower() for w in (words if words is not None else english_stop_words())]
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(stop))


def non_empty_tokens(tokens: Column | str) -> Column:
    """The tokens without empty strings."""
    return F.filter(_col(tokens), lambda t: t != F.lit(""))


def char_length(text: Column | str) -> Column:
    """Unicode code points in the raw text; null stays null."""
    return F.length(_col(text))


def word_count(text: Column | str) -> Column:
    """Maximal runs of non-white-space characters; blank gives 0, null null."""
    return F.regexp_count(_col(text), F.lit(WORD_RUN)).cast("int")


def binarize_label(cls: Column | str, positive: int = 0) -> Column:
    """1 when the class equals ``positive``, 0 for any other class, null for null."""
    return (_col(cls) == F.lit(positive)).cast("int")


def with_term_bag(df, tokens: str, out: str = "bag"):
    """Add the bag of words of each document as ``array<struct<term, n>>``.

    The tokens are sorted inside the row and each run of equal words becomes
    one ``(term, n)`` entry, so per-document term counts need no shuffle and
    cost ``O(k log k)`` for a document of ``k`` words. The sorted array and
    the run starts are separate projections: Spark keeps a projection that is
    referenced several times instead of inlining it, so neither is recomputed
    per element. A null or empty token list gives an empty bag.
    """
    sorted_col, starts_col = f"__{out}_sorted", f"__{out}_starts"
    s = F.col(sorted_col)
    df = df.withColumn(sorted_col, F.array_sort(F.coalesce(F.col(tokens), F.array().cast("array<string>"))))
    df = df.withColumn(
        starts_col,
        F.filter(
            F.sequence(F.lit(1), F.size(s) + 1),
            lambda i: (i <= F.size(s)) & ((i == 1) | (F.try_element_at(s, i) != F.try_element_at(s, i - 1))),
        ),
    )
    starts = F.col(starts_col)
    bag = F.transform(
        starts,
        lambda start, j: F.struct(
            F.element_at(s, start).alias("term"),
            (F.coalesce(F.try_element_at(starts, j + 2), F.size(s) + 1) - start).cast("long").alias("n"),
        ),
    )
    return df.withColumn(out, bag).drop(sorted_col, starts_col)
