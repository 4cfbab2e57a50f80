"""Row-wise text work in Arrow batches.

``append_columns`` runs one function over the text column of every batch and
appends what it returns. The function is made once per task, so models and
caches are set up once and not per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Worker = Callable[[list[str | None]], list[pa.Array]]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in slices of up to ``rows`` rows, so that few texts are Python objects at a time."""
    for batch in batches:
        for k in range(0, max(1, len(batch)), rows):
            yield batch.slice(k, rows)


def append_columns(df: DataFrame, text: str, added: str, start: Callable[[], Worker]) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, computed from ``text``.

    ``start()`` runs once per task and returns the function that turns a batch
    of texts (nulls included) into one Arrow array per added column. An input
    column with the name of an added one is replaced.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [i for i, f in enumerate(df.schema) if f.name.lower() not in names]
    schema = StructType([df.schema[i] for i in kept] + new.fields)
    at = [c.lower() for c in df.columns].index(text.lower())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in in_parts(batches):
            arrays = work(batch.column(at).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + arrays, names=schema.names)

    return df.mapInArrow(run, schema)


def slices(texts: list[str | None], size: int = 4_000_000) -> list[list[str]]:
    """The texts in order, null as the empty text, in lists of about ``size`` characters."""
    out: list[list[str]] = [[]]
    chars = 0
    for t in texts:
        if chars > size:
            out.append([])
            chars = 0
        out[-1].append(t or "")
        chars += len(t or "")
    return out
