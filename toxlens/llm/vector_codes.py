"""Vector codes: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are fitted by alternating between assigning every part to its
nearest entry and moving the entries to the mean of their parts. Most parts keep
their entry from round to round, and bounds show it without comparing: the
distance from a part to a group of entries, measured in some round, can have
shrunk by no more than these entries have moved since. All earlier codebooks
are kept, so the way an entry moved is its true displacement since that round
and not the sum of its steps. Only groups that could hold a nearer entry are
compared exactly.

All numbers are whole, so distances are exact and results are the same for any
partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from toxlens.sources.storage import file_system, fresh_path

#: Groups of entries that share a bound.
GROUPS = 8
#: Largest size of a scaled component. Squared distances of longer ones would not be exact.
LIMIT = (1 << 24) - 1
#: Bounds are held in single precision; this share makes up for rounding.
SLACK = 1e-6


def squares(parts: np.ndarray) -> np.ndarray:
    """Squared length of each row."""
    return np.einsum("ij,ij->i", parts, parts)


def nearest_entries(parts: np.ndarray, code: np.ndarray, bound: np.ndarray, stamp: np.ndarray, history: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """The entry of the newest codebook nearest to each of ``parts``, ties to the lower index.

    ``code`` is each part's entry so far. ``bound`` holds, for each group of
    entries, a distance that all of them but that entry kept in round ``stamp``.
    ``history`` holds the codebooks of all rounds. Returns the new code, bound
    and stamp, and the squared distance.
    """
    now, entries = len(history) - 1, history[-1]
    size = -(-len(entries) // GROUPS)
    starts = range(0, len(entries), size)
    steps = np.sqrt([squares(entries - old) for old in history]) * (1 + SLACK)
    moved = np.stack([steps[:, s : s + size].max(axis=1) for s in starts], axis=1)
    bound, stamp = bound.copy(), stamp.copy()
    groups = np.arange(len(starts))
    least = bound[:, groups] - moved[stamp[:, groups], groups]

    own = squares(parts - entries[code])
    radius = np.sqrt(own) * (1 + SLACK)
    best, at = own.copy(), code.copy()
    lengths, scanned = squares(parts), []
    for g, start in enumerate(starts):
        rows = np.flatnonzero(least[:, g] <= radius)
        if len(rows):
            group = entries[start : start + size]
            apart = lengths[rows, None] - 2 * (parts[rows] @ group.T) + squares(group)
            first = apart.argmin(axis=1)
            each = np.arange(len(rows))
            nearest = apart[each, first]
            apart[each, first] = np.inf
            first += start
            better = (nearest < best[rows]) | ((nearest == best[rows]) & (first < at[rows]))
            best[rows[better]], at[rows[better]] = nearest[better], first[better]
            scanned.append((g, rows, first, nearest, apart.min(axis=1)))

    # An entry that a part left is again one of its group's others.
    left = np.flatnonzero(at != code)
    group = code[left] // size
    bound[left, group] = np.minimum(least[left, group], np.sqrt(own[left]) * (1 - SLACK))
    stamp[left, group] = now
    for g, rows, first, nearest, second in scanned:
        bound[rows, g] = np.sqrt(np.where(first == at[rows], second, nearest)) * (1 - SLACK)
        stamp[rows, g] = now
    return at, bound, stamp, best


def whole_vectors(df: DataFrame, vector: str, keep: list[str], scale: int) -> DataFrame:
    """``row`` (the columns ``keep``) and ``x``: each component times ``scale``, rounded down.

    Rows whose vector is null or holds null, infinite or undefined components are left out.
    """
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = F.transform(vector, lambda v: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(v.cast("double") * scale))).cast("int"))
    return df.where(F.col(vector).isNotNull() & finite).select(F.struct(*keep).alias("row"), whole.alias("x"))


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    """A column of equally long lists as one row of numbers each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def assigned(state: DataFrame, history: list[list[np.ndarray]], cuts: list[int]) -> DataFrame:
    """``state`` with every part assigned to the newest of ``history`` (for each part its codebooks, oldest first)."""
    shared = state.sparkSession.sparkContext.broadcast(history)
    parts = len(history)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            x = matrix(batch["x"], n).astype(np.float64)
            if "code" in batch.schema.names:
                code = matrix(batch["code"], n).astype(np.int64)
                bound, stamp = (matrix(batch[c], n).reshape(n, parts, GROUPS) for c in ("bound", "stamp"))
            else:
                code, bound, stamp = np.zeros((n, parts), np.int64), np.zeros((n, parts, GROUPS), np.float32), np.zeros((n, parts, GROUPS), np.int8)
            found = [nearest_entries(x[:, cuts[p] : cuts[p + 1]], code[:, p], bound[:, p], stamp[:, p], shared.value[p]) for p in range(parts)]
            code, bound, stamp, error = (np.stack(c, axis=1) for c in zip(*found))
            lists = lambda values, kind: pa.FixedSizeListArray.from_arrays(pa.array(values.ravel(), kind), values.size // n).cast(pa.list_(kind))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["x"], lists(code, pa.int16()), lists(bound, pa.float32()), lists(stamp, pa.int8()), pa.array(error.sum(axis=1).astype(np.int64))],
                names=["row", "x", "code", "bound", "stamp", "error"],
            )

    added = StructType.fromDDL("code array<smallint>, bound array<float>, stamp array<tinyint>, error bigint")
    return state.mapInArrow(assign, StructType(state.select("row", "x").schema.fields + added.fields))


def moved_entries(state: DataFrame, books: list[np.ndarray], cuts: list[int]) -> list[np.ndarray]:
    """The codebooks with every entry at the mean of its parts, rounded down; unused ones stay.

    Every task adds up its own parts, so what reaches the driver is one row per entry.
    """
    parts, entries, width = len(books), len(books[0]), max(b - a for a, b in zip(cuts, cuts[1:]))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            x, code = (matrix(batch[c], len(batch)) for c in ("x", "code"))
            for p in range(parts if len(batch) else 0):
                np.add.at(totals[p, :, : cuts[p + 1] - cuts[p]], code[:, p], x[:, cuts[p] : cuts[p + 1]])
                counts[p] += np.bincount(code[:, p], minlength=entries)
        p, e = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(p, pa.int32()), pa.array(e, pa.int32()), pa.array(counts[p, e]), pa.array(list(totals[p, e]), pa.list_(pa.int64()))],
            names=["part", "entry", "n", "total"],
        )

    sums = state.select("x", "code").mapInArrow(add_up, "part int, entry int, n bigint, total array<bigint>")
    rows = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[k]) for k in range(width)]).alias("total")).collect()
    moved = [b.copy() for b in books]
    for r in rows:
        moved[r["part"]][r["entry"]] = [t // r["n"] for t in r["total"][: cuts[r["part"] + 1] - cuts[r["part"]]]]
    return moved


def compress_vectors(df: DataFrame, vector: str, vec_id: str, keep: list[str], parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, list[np.ndarray]]:
    """The columns ``keep`` of ``df`` with ``code`` (one byte per part) and ``error``, and the codebooks.

    Components count as whole numbers: ``scale`` times their value, rounded
    down, and 2**24 - 1 at most in size. ``error`` is the squared distance from a
    vector to its entries. Codebooks start with the vectors of the ``entries``
    smallest ``vec_id`` (ties by vector, null last); with fewer vectors there are
    fewer entries.

    Rows whose vector is null or holds null, infinite or undefined components
    are left out, and so are vectors of another length than that of the smallest
    ``vec_id``. Input columns named like an added one are replaced. ``entries``
    is 256 at most.
    """
    spark = df.sparkSession
    keep = [c for c in keep if c.lower() not in ("code", "error")]
    vectors = whole_vectors(df.withColumn("row_id", F.col(vec_id)), vector, ["row_id", *keep], scale)
    order = [F.asc_nulls_last("row.row_id"), F.asc("x")]
    smallest = vectors.orderBy(*order).limit(1).select(F.size("x")).first()
    length = smallest[0] if smallest else 0
    vectors = vectors.where(F.size("x") == length)
    first = [r["x"] for r in vectors.orderBy(*order).limit(entries).select("x").collect()]
    start = np.array(first, np.float64).reshape(len(first), length)
    cuts = [length * p // parts for p in range(parts + 1)]
    history = [[start[:, a:b]] for a, b in zip(cuts, cuts[1:])]

    path, state = fresh_path(spark, "vector-codes"), vectors
    for k in range(rounds + 1 if len(start) else 0):
        assigned(state, history, cuts).write.parquet(f"{path}/{k}")
        state = spark.read.parquet(f"{path}/{k}")
        if k:
            fs, before = file_system(spark, f"{path}/{k - 1}")
            fs.delete(before, True)
        if k < rounds:
            for books, moved in zip(history, moved_entries(state, [b[-1] for b in history], cuts)):
                books.append(moved)
    if not len(start):
        state = vectors.select("*", F.array().cast("array<smallint>").alias("code"), F.lit(0).cast("bigint").alias("error"))
    code = F.unhex(F.array_join(F.transform("code", lambda c: F.lpad(F.hex(c.cast("bigint")), 2, "0")), ""))
    return state.select(*[F.col(f"row.{c}").alias(c) for c in keep], code.alias("code"), "error"), [b[-1].astype(np.int64) for b in history]
