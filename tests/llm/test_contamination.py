"""Benchmark items found in whole, edited and not at all."""

from __future__ import annotations

import random

import numpy as np

from seriesforge.llm import contamination


def test_alignment_equals_the_textbook_recurrence():
    rng = np.random.default_rng(3)
    for _ in range(50):
        a, b = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(1, 15))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                same = 1 if a[i - 1] == b[j - 1] else -1
                table[i, j] = max(0, table[i - 1, j - 1] + same, table[i - 1, j] - 1, table[i, j - 1] - 1)
        assert contamination.smith_waterman(a, b) == table.max()


def test_copies_and_edited_copies_are_found(spark):
    rng = random.Random(2)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [text(40) for _ in range(12)] + [["only", "three", "words"]]
    edited = list(items[1])
    edited[8:9], edited[20] = [], "changed"
    docs = [
        (1, " ".join(text(300) + items[0] + text(200))), (2, " ".join(text(9000) + edited + text(10))),
        (3, ", ".join(items[2]).upper() + "!"), (4, " ".join(text(500))), (5, " ".join(text(50) + items[3][:12] + text(50))),
        (6, None), (7, ""), (None, " ".join(items[4])), (8, "only three words"), (1, " ".join(items[5])),
    ]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(99, None), (0, " ".join(items[0]))], "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = {(r["doc_id"], r["item_id"]) for r in contamination.find_items(table, benchmark).collect()}
    assert found == {(1, 0), (2, 1), (3, 2), (None, 4), (1, 5)}
    clean = contamination.without_items(table, benchmark)
    assert clean.columns == table.columns and sorted(r["doc_id"] for r in clean.collect()) == [4, 5, 6, 7, 8]
    assert contamination.without_items(table, benchmark.limit(0)).count() == 10
    assert contamination.find_items(table.limit(0), benchmark).count() == 0


def test_copies_with_every_eighth_word_changed_are_found(spark):
    rng = random.Random(6)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [text(38) for _ in range(10)]
    changed = [[f"changed{i}" if i % 8 == 7 else w for i, w in enumerate(item)] for item in items]
    docs = spark.createDataFrame([(i, " ".join(text(60) + c + text(60))) for i, c in enumerate(changed)] + [(100, " ".join(items[0]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in contamination.find_items(docs, benchmark).collect()}
    assert found == {(i, i): 30 for i in range(10)} | {(100, 0): 38}
