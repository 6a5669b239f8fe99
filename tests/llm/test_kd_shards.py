"""Shards of odd and skewed rows: equal sizes, gapless slots, copies together, small ranges of metadata."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from seriesforge.llm import kd_shards


def test_equal_sizes_with_copies_together(spark):
    rng = random.Random(3)
    docs = [(i, "é" * rng.randrange(60), f"src{rng.randrange(9)}", rng.choice([None, float("nan"), float("inf"), 1.5, -2.0]), 1) for i in range(3000)]
    docs += [(5000 + i, "a hot text", "src3", 1.0, 1) for i in range(1500)] + [(7000 + i, f"copied text {i % 90}", f"src{i % 7}", 0.0, 1) for i in range(270)]
    docs += [(None, None, None, None, None), (1, "twice", "x", 1.0, 1), (1, "twice", "x", 1.0, 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, score double, shard int").repartition(4)
    found = kd_shards.shard_documents(frame, ["source", "score"], shards=5).collect()
    size = lambda t: len((t or "").encode()) + 1
    assert sorted(((r["doc_id"], r["size"], r["text_crc32"]) for r in found), key=repr) == sorted(((d[0], size(d[1]), zlib.crc32((d[1] or "").encode())) for d in docs), key=repr)
    total, slots = Counter(), defaultdict(list)
    for r in found:
        total[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sorted(total) == list(range(5))
    assert max(total.values()) < 1.1 * min(total.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    where = defaultdict(set)
    for r in found:
        if r["doc_id"] and r["doc_id"] >= 7000:
            where[(r["doc_id"] - 7000) % 90].add(r["shard"])
    assert all(len(s) == 1 for s in where.values())


def test_shards_hold_small_ranges(spark):
    rng = random.Random(4)
    place = {i: (rng.random(), rng.random()) for i in range(2000)}
    frame = spark.createDataFrame([(i, f"text {i:04}", *p) for i, p in place.items()], "doc_id long, text string, x double, y double")
    found = kd_shards.shard_documents(frame, ["x", "y"], target_bytes=5000).collect()
    inside = defaultdict(list)
    for r in found:
        inside[r["shard"]].append(place[r["doc_id"]])
    assert len(inside) == 4
    area = [(max(x) - min(x)) * (max(y) - min(y)) for x, y in (zip(*p) for p in inside.values())]
    assert max(area) < 0.3  # a quarter of the square each


def test_few_or_no_rows(spark):
    frame = spark.createDataFrame([(1, "a", "s"), (2, "b", "s")], "doc_id long, text string, source string")
    assert {r["slot"] for r in kd_shards.shard_documents(frame, ["source"], shards=8).collect()} <= {0, 1}
    assert kd_shards.shard_documents(frame, ["source"]).select("shard").distinct().count() == 1
    assert kd_shards.shard_documents(frame.limit(0), ["source"], shards=8).count() == 0
