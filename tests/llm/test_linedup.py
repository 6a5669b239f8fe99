"""Repeated passages against a search of every run of lines."""

from __future__ import annotations

import random
import re

from seriesforge.llm import linedup

LEAST = linedup.LEAST_WORDS


def cut_by_search(texts: list[str | None]) -> list[str | None]:
    """Try every run of word-bearing lines with at least LEAST words against all earlier places."""
    lines = [[(i, x) for i, x in enumerate((t or "").split("\n")) if re.search(r"[^\x20\x09-\x0D]", x)] for t in texts]
    seen: set[tuple[str, ...]] = set()
    out: list[str | None] = []
    for text, own in zip(texts, lines):
        gone: set[int] = set()
        for end in range(1, len(own) + 1):  # runs are added in the order of their ends only after the check
            for start in range(end):
                run = tuple(x for _, x in own[start:end])
                if sum(len(x.split()) for x in run) >= LEAST and run in seen:
                    gone |= set(range(own[start][0], own[end - 1][0] + 1))
            for start in range(end):
                seen.add(tuple(x for _, x in own[start:end]))
        out.append(None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone))
    return out


def test_equals_a_search_of_all_runs(spark):
    rng = random.Random(4)
    line = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.choice([1, 2, 8, 20, 60])))
    common = [line() for _ in range(30)]
    texts: list[str | None] = [None, "", "\n\n", "one"]
    for _ in range(60):
        own: list[str] = []
        for _ in range(rng.randrange(1, 6)):
            at = rng.randrange(len(common))
            own += common[at : at + rng.randrange(1, 9)] if rng.random() < 0.6 else [line(), " \t"]
        texts.append("\n".join(own))
    texts += ["\n".join(["one word each"] * 40), texts[10], "\n".join(f"x{i}" for i in range(70)), "\n".join(f"x{i}" for i in range(70))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r["text"] for r in linedup.remove_repeats(docs).collect()}
    wanted = cut_by_search(texts)
    assert [found[i] for i in range(len(texts))] == wanted
    assert sum(a != b for a, b in zip(texts, wanted)) > 20


def test_repeated_rows_null_ids_and_clashing_names(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long, "a"), (1, long, "b"), (2, "x\n" + long, "c"), (None, "y", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Runs string")
    found = linedup.remove_repeats(docs)
    assert found.columns == docs.columns
    assert sorted((r["Runs"], r["text"]) for r in found.collect()) == [("a", long), ("b", long), ("c", "x"), ("d", "y")]
    assert linedup.remove_repeats(docs.limit(0)).count() == 0
