"""CSV and Parquet scans and sinks for stage tables and reports."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_MARKER = "\u0000"


def csv_scan(spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = True) -> DataFrame:
    """Read a headered CSV export.

    Fields may be double-quoted with inner quotes doubled, and quoted fields
    may hold newlines and carriage returns (``multi_line``). An unquoted empty
    field is null and a quoted empty field is the empty string. With ``schema``
    the declared types are applied by column position and nothing is inferred,
    and a large file is read by many tasks; without one, each file with
    ``multi_line`` is read by one.
    """
    # The CSV parser hands back ``nullValue`` for an unquoted empty field and
    # ``emptyValue`` for a quoted one; Spark then turns values equal to
    # ``nullValue`` into null. A marker that never occurs in text keeps the
    # two apart: unquoted empty becomes null, quoted empty stays "".
    options = {
        "multiLine": multi_line,
        "quote": '"',
        "escape": '"',
        "nullValue": NULL_MARKER,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "mode": "FAILFAST",
    }
    if schema is not None and multi_line:
        text = {k: str(v).lower() if isinstance(v, bool) else v for k, v in options.items()}
        return csv_records(spark, path).select(F.from_csv("record", F.lit(schema), text).alias("row")).select("row.*")
    reader = spark.read.options(header=True, enforceSchema=True, **options)
    return (reader.schema(schema) if schema is not None else reader.option("inferSchema", True)).csv(path)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``: the records of headered CSV files, whose quoted fields may hold newlines, without the headers.

    Files are read in blocks, as lines of text. A line ends a record if the
    quotes up to it are even in number, so the quotes are counted per block
    first. The rest of a record that a block's end cuts apart is looked up in the
    blocks after it. One number and at most one such rest per block reach Spark's
    driver.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    blocks = sorted(tuple(r) for r in lines.groupBy("file", "block").agg(F.sum(quotes) % 2).collect())
    inside, odd, last = {}, 0, None
    for file, block, count in blocks:
        odd = odd if file == last else 0
        inside[file, block] = bool(odd)
        odd, last = (odd + count) % 2, file

    def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], str]]:
        for batch in batches:
            yield from zip(zip(batch["file"].to_pylist(), batch["block"].to_pylist()), batch["value"].to_pylist())

    def first_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The lines of a block up to the one that ends the record it begins in."""
        found: dict[tuple[str, int], list] = {}
        for place, line in in_blocks(batches):
            rest = found.setdefault(place, [[], False])
            if not rest[1]:
                rest[0].append(line)
                rest[1] = line.count('"') % 2 == 1
        rows = [{"file": f, "block": b, "rest": "\n".join(part), "ended": ended} for (f, b), (part, ended) in found.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema({"file": pa.string(), "block": pa.int64(), "rest": pa.string(), "ended": pa.bool_()}))

    rests: dict[tuple[str, int], str] = {}
    if cut := [place for place, begun in inside.items() if begun]:
        wanted = F.struct("file", "block").isin([F.struct(F.lit(f), F.lit(b).cast("long")) for f, b in cut])
        heads = {(r["file"], r["block"]): r for r in lines.where(wanted).mapInArrow(first_ends, "file string, block long, rest string, ended boolean").collect()}
        places = list(inside)
        for before, place in reversed(list(zip(places, places[1:]))):
            if place in heads:
                head = heads[place]
                rests[before] = head["rest"] if head["ended"] or place not in rests else head["rest"] + "\n" + rests[place]

    def whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, part, is_open, skip, found = None, [], False, False, []

        def end(record: str) -> None:
            nonlocal skip
            if not skip and record not in ("", "\r"):
                found.append(record.removesuffix("\r"))
            skip = False

        for at, line in in_blocks(batches):
            if at != place:
                if part:
                    end("\n".join([*part, *([rests[place]] if place in rests else [])]))
                # A header and the rest of the record before are no records of this block.
                place, part, is_open, skip = at, [], inside[at], inside[at] or at[1] == 0
            part.append(line)
            is_open ^= line.count('"') % 2 == 1
            if not is_open:
                end("\n".join(part))
                part = []
            if len(found) >= 1000:
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["record"])
                found.clear()
        if part:
            end("\n".join([*part, *([rests[place]] if place in rests else [])]))
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["record"])

    return lines.mapInArrow(whole_records, "record string")


def csv_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a result table as CSV with a header, overwriting.

    Text is always quoted with inner quotes doubled, so commas, quotes and
    line breaks survive a round trip through :func:`csv_scan`; null is
    written as an unquoted empty field. ``single_file`` is for small reports
    only (it funnels all rows through one task).
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("escapeQuotes", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a stage table, including array and vector columns."""
    return spark.read.parquet(path)


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite a stage table and return it read back from storage.

    Reading back cuts the lineage: later stages scan the stored table instead
    of recomputing the plan that produced it.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
