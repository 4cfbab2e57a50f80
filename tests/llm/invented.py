"""Small invented documents with the odd rows that operators must bear."""

from __future__ import annotations

import random

WORDS = ["lora", "ipso", "dolu", "sita", "améta", "conse", "ctetu", "adipi", "scing", "elitu", "vivam", "portu", "nequé", "magna", "turpi"]


def prose(seed: int, words: int) -> str:
    """Made-up sentences, the same for the same seed."""
    pick = random.Random(seed)
    text = [pick.choice(WORDS) + pick.choice(WORDS) for _ in range(words)]
    return "\n".join(" ".join(text[k : k + 12]).capitalize() + "." for k in range(0, words, 12))


def odd_documents() -> list[tuple]:
    """``doc_id, text`` with nulls, empty and very long texts, copies, near copies and repeated rows."""
    base = prose(1, 150)
    near = base.replace(base.split()[70], "changed", 1)
    shared = prose(2, 80)
    rows = [
        (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "two words"), (6, base), (7, base), (8, near),
        (9, prose(3, 60) + "\n" + shared), (10, shared + "\n" + prose(4, 60)), (11, "spam egg " * 9000), (12, "x" * 60_000),
        (13, prose(5, 300)), (13, prose(5, 300)), (None, prose(6, 90)), (None, None), (14, "ONE"), (15, "漢字 😀 é\x00\x1c"), (16, "!!! ### $$$"),
    ]
    return rows


def documents(spark, rows=None):
    """The rows as a table with extra columns whose names operators also use."""
    rows = odd_documents() if rows is None else rows
    schema = "doc_id long, text string, node long, content string, score string, ranges int, place int"
    return spark.createDataFrame([(*r, 7, "c", None, 1, 2) for r in rows], schema)
