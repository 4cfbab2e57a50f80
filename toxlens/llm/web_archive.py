"""Web archives with a two-level capture index.

Every page becomes one gzipped WARC record. The captures are sorted by their
URL with the host reversed and written as lines in compressed blocks; a sparse
directory holds the first key of every block. A lookup searches the directory,
reads one block, searches its lines and reads the record's byte range.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toxlens.operators.components import stored
from toxlens.llm.rows import in_parts

#: Stands for a null page id in the index, below every other.
NO_ID = -(1 << 63)
#: Compressed bytes of records that one task reads, about.
TASK_BYTES = 16 << 20
CAPTURE = "key string, id long, file string, offset long, length long"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder; Spark writes local URIs with one slash."""
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", uri))


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the right, then path and query. Scheme, user and fragment do not count.

    A null URL has the empty key.
    """
    site = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#]*)", 1)
    rest = F.regexp_extract(url, r"^(?:(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*)?([^#]*)", 1)
    host = F.array_join(F.reverse(F.split(F.lower(site), r"\.")), ",")
    return F.coalesce(F.concat(host, F.lit(")"), F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))), F.lit(""))


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzipped WARC record: a response, or a revisit that names the response with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"\s+", "%20", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + squeeze.flush()


def parsed(data: bytes) -> dict:
    """What ``record`` wrote: ids, type, and the payload with its size and digest.

    A revisit has no payload of its own; size and digest come from its headers.
    """
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(name[10:-1]) if name and name != "<urn:page:>" else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "record_type": fields["WARC-Type"],
        "refers_to": number(fields.get("WARC-Refers-To")),
        "payload": None if revisit else payload,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"][5:] if revisit else payload_digest(payload),
    }


@dataclass
class Archive:
    """A written archive: its folder and, for each index file, the key it begins with."""

    folder: str
    parts: list[tuple[tuple[str, int], str]]


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``id, sha, refers_to`` of the pages whose payload an earlier page id also has."""
    payloads = pages.select("id", "sha", "size").where(F.col("id").isNotNull() & (F.col("size") >= least_bytes))
    first = payloads.groupBy("sha", "size").agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return payloads.join(first, ["sha", "size"]).where("id <> refers_to").select("id", "sha", "refers_to").distinct()


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, block_lines: int = 3000, page_id: str = "page_id", url: str = "url", html: str = "html") -> Archive:
    """Write one record per row of ``pages`` and the capture index into ``folder``, a new shared folder.

    The payload is the html in UTF-8, null being empty. Of equal payloads of at
    least ``least_bytes`` bytes, the smallest page id is the response and other
    ids revisit it. Rows with a null page id are always responses. A task that
    runs again writes new files; only those of the run that counts are indexed.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(page_id).cast("long").alias("id"), F.col(url).alias("url"), url_key(F.col(url)).alias("key"), payload.alias("payload"),
        F.sha1(payload).alias("sha"), F.octet_length(payload).alias("size"),
    )
    rows = rows.join(revisits(rows, least_bytes), ["id", "sha"], "left").select("id", "url", "key", "payload", "refers_to")

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(f"{path}/warc", recursive=True)
        name, offset, out = f"warc/{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in in_parts(batches):
                lines = []
                for i, u, key, data, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                    written = record(i, u, data, refers_to, date)
                    out.write(written)
                    lines.append((key, NO_ID if i is None else i, name, offset, len(written)))
                    offset += len(written)
                yield table(lines)
        finally:
            if out:
                out.close()

    # Stored, because dealing rows out by range reads them twice and every reading would write the records again.
    captures = stored(rows.mapInArrow(write_records, CAPTURE), "captures")

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(f"{path}/index", recursive=True)
        name = f"index/{uuid.uuid4().hex}"
        directory, waiting, offset, out = [], [], 0, None

        def flush(lines: list[list]) -> None:
            nonlocal offset
            block = zlib.compress("\n".join(map(json.dumps, lines)).encode())
            out.write(block)
            directory.append([lines[0][0], lines[0][1], offset, len(block)])
            offset += len(block)

        for batch in batches:
            waiting += map(list, zip(*(c.to_pylist() for c in batch.columns)))
            if waiting and out is None:
                out = store.open_output_stream(f"{path}/{name}.blocks", compression=None)
            while len(waiting) >= block_lines:
                flush(waiting[:block_lines])
                del waiting[:block_lines]
        if out is not None:
            if waiting:
                flush(waiting)
            out.close()
            with store.open_output_stream(f"{path}/{name}.directory", compression=None) as listing:
                listing.write(json.dumps(directory).encode())
            yield pa.RecordBatch.from_pylist([{"key": directory[0][0], "id": directory[0][1], "file": name}])

    # The id is part of the order, so captures of one address may fill several index files.
    ordered = captures.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    parts = ordered.mapInArrow(write_blocks, "key string, id long, file string").collect()  # one row per index file
    return Archive(folder, sorted(((p["key"], p["id"]), p["file"]) for p in parts))


def table(lines: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("key", pa.string()), ("id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*lines) if lines else [()] * 5, schema)], schema=schema)


class IndexReader:
    """Looks captures up in the index of one archive; keeps the last directory and block it read."""

    def __init__(self, archive: Archive) -> None:
        self.store, self.path = open_store(archive.folder)
        self.parts = archive.parts
        self.firsts = [first for first, _ in archive.parts]
        self.directory: tuple = (None, [], [])
        self.block: tuple = (None, [], [])

    def load_directory(self, part: int) -> None:
        if self.directory[0] != part:
            with self.store.open_input_stream(f"{self.path}/{self.parts[part][1]}.directory", compression=None) as file:
                blocks = json.loads(file.read())
            self.directory = part, blocks, [(b[0], b[1]) for b in blocks]

    def load_block(self, part: int, number: int) -> None:
        if self.block[0] != (part, number):
            _, _, offset, length = self.directory[1][number]
            with self.store.open_input_file(f"{self.path}/{self.parts[part][1]}.blocks") as file:
                lines = [json.loads(x) for x in zlib.decompress(file.read_at(length, offset)).decode().split("\n")]
            self.block = (part, number), lines, [(x[0], x[1]) for x in lines]

    def captures(self, low: tuple[str, int], high: tuple[str, int]) -> Iterator[list]:
        """Index lines whose key and id lie from ``low`` to ``high``."""
        for part in range(max(0, bisect_left(self.firsts, low) - 1), bisect_right(self.firsts, high)):
            self.load_directory(part)
            firsts = self.directory[2]
            for number in range(max(0, bisect_left(firsts, low) - 1), bisect_right(firsts, high)):
                self.load_block(part, number)
                _, lines, keys = self.block
                yield from lines[bisect_left(keys, low) : bisect_right(keys, high)]


def read_captures(wanted: DataFrame, archive: Archive, url: str = "url", page_id: str | None = None) -> DataFrame:
    """The records of ``archive`` for the URLs of ``wanted``, or for its pairs of URL and page id.

    Returns ``page_id, record_type, refers_to, payload, payload_bytes,
    payload_digest``. Repeated requests are answered once, and a URL that was
    not captured gives no row. Requests are sorted, so neighbours share a block,
    and records are read in the order of their files.
    """
    spark = wanted.sparkSession
    exact = page_id is not None
    ids = F.coalesce(F.col(page_id).cast("long"), F.lit(NO_ID)) if exact else F.lit(NO_ID)
    keys = wanted.select(url_key(F.col(url)).alias("key"), ids.alias("id")).distinct()
    shared = spark.sparkContext.broadcast(archive)  # one entry per index file

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = IndexReader(shared.value)
        for batch in batches:
            for k in range(0, len(batch), 1000):
                part = batch.slice(k, 1000)
                yield table([tuple(line) for key, i in zip(part["key"].to_pylist(), part["id"].to_pylist()) for line in index.captures((key, i), (key, i if exact else -NO_ID))])

    found = stored(keys.repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInArrow(find, CAPTURE), "found")
    # The rows are small, what they stand for is not: the tasks are counted by the bytes to read.
    tasks = max(1, (found.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES)
    by_place = found.repartition(tasks, "file", F.floor(F.col("offset") / TASK_BYTES)).sortWithinPartitions("file", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(shared.value.folder)
        name, file = None, None
        for batch in batches:
            rows, size = [], 0
            for _, _, at, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if at != name:
                    name, file = at, store.open_input_file(f"{path}/{at}")
                rows.append(parsed(file.read_at(length, offset)))
                size += rows[-1]["payload_bytes"]
                if size > 16_000_000:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    return by_place.mapInArrow(read, "page_id long, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")
