from __future__ import annotations

import hashlib
import re

import pytest
import zstandard

from tests.llm.invented import documents, odd_documents, prose
from toxlens.llm import fill_in_middle as fim
from toxlens.llm.text_frames import with_frames

# Made up for the test: texts that hold a mark, almost hold one, or mix line ends.
ROWS = [*odd_documents(), (20, "a <M> b\nc"), (21, "<P"), (22, "x<\nS>\n<S\n>"), (23, "a\r\nb\n\nc\r"), (24, "\n" * 50), (25, prose(9, 3000)), (26, "é" * 3000 + "\n漢")]


def arranged_plainly(doc_id, text, percent=100):
    """Lines, form, lengths and output of one text, by cutting the list of its lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in fim.MARKS) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    form = "spm" if h[3] % 100 < 50 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), form, len(prefix), len(middle), output


@pytest.mark.parametrize("size, percent", [(65_536, 100), (40, 100), (40, 50)])
def test_moved_middles_equal_plain_cuts(spark, size, percent):
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    framed = with_frames(documents(spark, ROWS).selectExpr("*", "'clash' AS form"), size=size, marks=fim.MARKS)
    arranged = fim.fill_in_middle(framed, percent=percent)
    digests = fim.with_digests(arranged).collect()
    want = sorted([(str(i), *arranged_plainly(i, t, percent)[:4], sha(arranged_plainly(i, t, percent)[4]), sha(t)) for i, t in ROWS], key=str)
    assert sorted([(str(r.doc_id), r.n, r.form, r.prefix_chars, r.middle_chars, r.output_sha256, r.restored_sha256) for r in digests], key=str) == want
    texts = sorted((str(r.doc_id), r.text) for r in fim.output_text(arranged).collect())
    assert texts == sorted((str(i), arranged_plainly(i, t, percent)[4]) for i, t in ROWS)


def test_only_cut_frames_are_opened(spark):
    framed = with_frames(documents(spark, [(25, prose(9, 3000))]), size=500).first()
    opened = []
    tools = zstandard.ZstdCompressor(), zstandard.ZstdDecompressor()
    text = fim.FramedText([f.asDict() for f in framed.frames], *tools)
    text.decompress = lambda data: opened.append(data) or tools[1].decompress(data)
    start, stop = text.cut(31), text.cut(190)
    found = b"".join(map(tools[1].decompress, text.between(start, stop))).decode()
    assert found == "".join(prose(9, 3000).splitlines(keepends=True)[31:190])
    assert len(text.frames) > 30 and len(set(opened)) <= 2


def test_empty_table(spark):
    assert fim.with_digests(fim.fill_in_middle(with_frames(documents(spark, [])))).collect() == []
