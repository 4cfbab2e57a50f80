from __future__ import annotations

import base64
import hashlib

import pytest

from toxlens.llm import web_archive
from toxlens.sources.storage import fresh_path

PAGES = [
    (4, "http://www.Example.com/a?x=1#top", "<p>one</p>"), (2, "https://example.org", "<p>one</p>"), (3, None, None), (5, "//example.com:80/b c", ""),
    (None, "http://example.com/a", "<p>one</p>"), (6, "no url", "é" * 5000), (4, "http://www.Example.com/a?x=1#top", "<p>one</p>"), (7, "http://example.org/", "<p>two</p>\r\n\r\n"),
]
SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize("least", [0, 5])
def test_pages_come_back_through_the_index(spark, least):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    archive = web_archive.write_archive(pages, fresh_path(spark, "archive"), least_bytes=least, block_lines=2)
    got = web_archive.read_captures(pages, archive, page_id="page_id").collect()
    first = {"<p>one</p>": 2, "": 3 if least == 0 else None}
    want = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        head = first.get(html or "")
        revisit = page is not None and head not in (None, page)
        want.append((page, "revisit" if revisit else "response", head if revisit else None, None if revisit else data, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode()))
    assert sorted(map(repr, want)) == sorted(repr((*r[:3], None if r.payload is None else bytes(r.payload), *r[4:])) for r in got)


def test_lookup_by_address_alone(spark):
    pages = spark.createDataFrame([(k, f"http://site{k % 5}.example.com/", str(k)) for k in range(200)], SCHEMA)
    archive = web_archive.write_archive(pages, fresh_path(spark, "archive"), block_lines=3)
    wanted = spark.createDataFrame([("https://SITE3.example.com/#part",), ("http://unknown.example.com/",), (None,)], "url string")
    assert sorted(r.page_id for r in web_archive.read_captures(wanted, archive).collect()) == list(range(3, 200, 5))


def test_keys_reverse_the_host(spark):
    urls = {"http://a.b.org/x/y?q=1#f": "org,b,a)/x/y?q=1", "HTTPS://u:p@B.org": "org,b)/", "": ")/"}
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.key for r in table.select("url", web_archive.url_key(table.url).alias("key")).collect()} == urls


def test_empty_table(spark):
    pages = spark.createDataFrame([], SCHEMA)
    archive = web_archive.write_archive(pages, fresh_path(spark, "archive"))
    assert web_archive.read_captures(pages, archive, page_id="page_id").collect() == []
