from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np

from tests.llm.invented import documents, odd_documents, prose
from toxlens.llm import chat, decontamination, sharding


def test_items_are_found_wherever_they_stand(spark):
    items = [(k, prose(200 + k, 12 + 3 * k)) for k in range(12)] + [(50, "two words"), (51, None), (52, "..."), (None, "one"), (None, prose(204, 24)), (3, prose(203, 21))]
    host = prose(300, 3000).split()
    rows = odd_documents() + [(1000 + k, " ".join([*host[: 170 * k], prose(200 + k, 12 + 3 * k).upper().replace(" ", ", "), *host[170 * k :]])) for k in range(12)]
    got = decontamination.find_items(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, i.item_id) for r in got.collect() for i in r["items"]}

    want = set()
    for doc_id, text in rows:
        codes = decontamination.word_codes(text)
        for item, words in items:
            own = decontamination.word_codes(words)
            if len(own):
                size = min(5, len(own))
                parts = np.unique(decontamination.shingles(own, size))
                if np.isin(parts, decontamination.shingles(codes, size)).mean() >= 0.8:
                    want.add((doc_id, item))
    assert found == want and len([w for w in want if w[0] and w[0] >= 1000]) >= 12
    assert {(4, None), (1004, None), (1004, 4)} <= found


def test_items_in_several_blocks_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 2)
    items = spark.createDataFrame([(k, prose(200 + k, 20)) for k in range(7)], "item_id long, text string")
    docs = documents(spark, [(k, prose(400, 50) + " " + prose(200 + k, 20)) for k in range(7)])
    assert {(r.doc_id, i.item_id) for r in decontamination.find_items(docs, items).collect() for i in r["items"]} == {(k, k) for k in range(7)}
    both = documents(spark, [*odd_documents(), (70, prose(201, 20) + " " + prose(206, 20)), (None, prose(202, 20))])
    several = sorted(map(str, decontamination.find_items(both, items).collect()))
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 100)
    assert several == sorted(map(str, decontamination.find_items(both, items).collect()))
    assert [r["items"] for r in decontamination.find_items(docs, items.limit(0)).collect()] == [[]] * 7
    assert decontamination.find_items(docs.limit(0), items).collect() == []


def test_cuts_give_the_smallest_largest_run():
    pick = random.Random(3)
    for _ in range(500):
        sizes, shards = [pick.choice([1, 2, 3, 9, 30]) for _ in range(pick.randint(0, 8))], pick.randint(1, 4)
        largest = lambda cuts: max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes))))
        best = min(map(largest, itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)))
        assert largest(sharding.minimax_cuts(sizes, shards)) == best


def test_shards_keep_equal_texts_together_and_number_rows(spark):
    rows = odd_documents() + [(100 + k, prose(k % 70, 30)) for k in range(140)]
    texts, slots = defaultdict(set), defaultdict(list)
    got = sharding.balanced_shards(documents(spark, rows), shards=5).collect()
    assert len(got) == len(rows)
    for row in got:
        texts[row.text_crc32].add(row.shard)
        slots[row.shard].append(row.slot)
    assert all(len(s) == 1 for s in texts.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(5))
    assert sharding.balanced_shards(documents(spark, []), shards=5).collect() == []


def test_snapshots_of_longer_conversations_are_dropped(spark, monkeypatch):
    monkeypatch.setattr(chat, "SPAN", 4)
    # Made-up chat turns.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "ok"), ("user", "<|end|>"), ("assistant", "bye")]
    rows = [(conv, k, *turn) for conv, n in ((1, 2), (2, 6), (3, 6), (4, 3)) for k, turn in enumerate(talk[:n])]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "hello!"), (6, 0, "user", "hi"), (6, None, "user", "late"), (None, 0, "user", "lost"), (2, 0, "user", "hi")]
    rows += [(7, k, "user", str(k)) for k in range(30)] + [(8, k, "user", str(k)) for k in range(29)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {(r.conv_id, r.part): r for r in chat.render_conversations(table, turns_per_part=20).collect()}
    assert set(got) == {(2, 0), (5, 0), (6, 0), (7, 0), (7, 1)}
    assert got[5, 0].text == "<|user|>\nhi\n<|end|>\n<|assistant|>\nhello!\n<|end|>\n"
    assert got[2, 0].n_turns == 6 and got[2, 0].text.count("<|end|>") == 6 and "< |end|>" in got[2, 0].text
    assert got[7, 1].text.startswith("<|user|>\n20\n") and got[7, 1].n_turns == 10
    assert chat.render_conversations(table.limit(0)).collect() == []


def test_maximal_conversations_by_comparing_all(spark):
    pick = random.Random(8)
    # Made-up turns from a tiny vocabulary, so that many conversations begin alike.
    talks = {conv: [(pick.choice(["user", "assistant"]), pick.choice(["a", "b"])) for _ in range(pick.randint(1, 4))] for conv in range(150)}
    rows = [(conv, k, *turn) for conv, turns in talks.items() for k, turn in enumerate(turns)]
    got = chat.render_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    begins = lambda a, b: b[: len(a)] == a
    want = {c for c, own in talks.items() if not any(begins(own, other) and (len(other) > len(own) or d < c) for d, other in talks.items() if d != c)}
    assert {r.conv_id for r in got} == want
    assert all(r.text == "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in talks[r.conv_id]) for r in got)


def test_turns_without_a_number_are_spread_and_come_last(spark):
    # Made-up chat turns.
    loose = [(1, None, "user", f"aside {i}") for i in range(300)] + [(1, None, None, None), (1, None, "user", "aside 0")]
    rows = [(1, 0, "user", "hello"), (1, 1, "assistant", "hi"), *loose]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = chat.numbered_turns(table).collect()
    assert sorted(r.place for r in turns) == list(range(1, 304))
    assert {r.text: r.place for r in turns if r.turn is not None} == {"hello": 1, "hi": 2}
    again = chat.numbered_turns(table.repartition(7, "text")).collect()
    assert {(r.role, r.text, r.place, r.a) for r in turns} == {(r.role, r.text, r.place, r.a) for r in again}
