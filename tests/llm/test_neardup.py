"""Near-duplicate classes against all pairs compared exactly, and signatures against the true similarity."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from seriesforge.llm import neardup, words


def shingle_counts(text: str | None) -> Counter:
    w = (text or "").split()
    n = min(5, len(w))
    return Counter(tuple(w[i : i + n]) for i in range(len(w) - n + 1)) if w else Counter()


def similarity(a: Counter, b: Counter) -> float:
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def classes_by_all_pairs(texts: list[str | None]) -> list[int]:
    sets, label = [shingle_counts(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and similarity(sets[i], sets[j]) >= 0.8:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    word = lambda: "w%d" % rng.randrange(3000)
    texts: list[str | None] = [None, "", "  ", "one two", "one two", "one two three"]
    for _ in range(25):
        base = [word() for _ in range(rng.randrange(60, 400))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(6)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    shared = [word() for _ in range(100)]  # a passage that many else different texts hold
    texts += [" ".join(shared + [word() for _ in range(60)]) for _ in range(40)]
    texts += [" ".join(["again"] * n) for n in (50, 55, 200)]  # only the number of repeats differs
    return texts


def test_classes_equal_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r["class_id"] for r in neardup.duplicate_classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == classes_by_all_pairs(texts)


def test_partners_in_a_large_family_are_linked(spark):
    """Most texts of the family are alike at 0.71, which is no link; each has one partner at 0.82."""
    rng = random.Random(8)

    def edited(text: list[str], n: int) -> list[str]:
        copy = list(text)
        for i in rng.sample(range(5, len(text) - 5, 5), n):
            copy[i] = f"edit{rng.random()}"
        return copy

    base = [f"w{i}" for i in range(300)]
    texts = [" ".join(edited(partners, 3)) for partners in (edited(base, 2) for _ in range(60)) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r["class_id"] for r in neardup.duplicate_classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == classes_by_all_pairs(texts)


def test_common_shingles_equal_counted_ones():
    rng = random.Random(4)
    texts = [" ".join(str(rng.randrange(3)) for _ in range(rng.randrange(5, 200))) for _ in range(12)]
    sets = neardup.multiset(*neardup.shingles(next(words.text_slices(pa.array(texts)))))
    found = neardup.common_shingles(*sets, np.arange(5), np.arange(5, 12))
    counts = [shingle_counts(t) for t in texts]
    assert found.tolist() == [[sum((a & b).values()) for b in counts[5:]] for a in counts[:5]]


def test_signatures_estimate_weighted_similarity():
    rng, agreed, true = random.Random(1), [], []
    for _ in range(150):
        base = [str(rng.randrange(12)) for _ in range(rng.randrange(20, 300))]
        pair = [" ".join(base), " ".join(base[: rng.randrange(10, len(base))] + ["z"] * rng.randrange(40))]
        part = next(words.text_slices(pa.array(pair)))
        a, b = neardup.signatures(*neardup.multiset(*neardup.shingles(part)), 2)
        agreed.append((a == b).mean())
        true.append(similarity(*map(shingle_counts, pair)))
    assert abs(np.mean(agreed) - np.mean(true)) < 0.015
    assert np.abs(np.array(agreed) - true).max() < 0.25


def test_one_row_of_each_class_stays(spark):
    long = " ".join(f"w{i}" for i in range(200))
    rows = [(3, long, 1), (1, long + " end", 2), (1, long + " end", 2), (2, "else", 3), (None, None, 4), (5, "", 5), (5, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Row_Key long")
    kept = neardup.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r[2], r[0]) for r in kept.collect()) == [(2, 1), (3, 2), (4, None), (5, 5), (5, 5)]
    assert neardup.one_of_each(docs.limit(0)).count() == 0
