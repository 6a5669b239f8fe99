"""Quality measures against a plain word-by-word count, and the ledger's policies."""

from __future__ import annotations

import random
import re
from collections import Counter

from seriesforge.llm import quality

# Made-up texts, deliberately odd: repeats, junk, no words, wide characters.
TEXTS = [
    None, "", "  \n\t ", "one", "a b c a b c a b c", "# * $ %% &|<>", "same line\nsame line\n\nsame line \nother",
    "ÀÉÎ ñ 漢字 \U0001f600 word", "from " * 400, "x" * 70_000, "line\r\nline\r\nidiot, you CLOWN\nLINE", "a b\x0bc\x0cd e",
] + ["one two three four five six seven eight nine ten %d" % i for i in range(3)]


def plain_count(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered)}


def test_measures_equal_a_plain_count(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in quality.ledger(docs).collect()}
    for i, text in enumerate(TEXTS):
        wanted = plain_count(text)
        assert {k: found[i][k] for k in wanted} == wanted, text
    assert found[10]["n_abusive"] == 2


def test_policies_and_ablation_read_only_the_masks(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(1, clean), (2, "short"), (3, clean + " idiot" * 3), (4, None), (None, clean)], "doc_id long, text string")
    book = quality.ledger(docs).cache()
    assert {r["doc_id"] for r in book.where(quality.kept(book["failures"], "2")).collect()} == {1, None}
    assert {r["doc_id"] for r in book.where(quality.kept(book["failures"], "base")).collect()} == {1, 3, None}
    rules = {r["rule"]: (r["n_failed"], r["n_failed_alone"]) for r in quality.ablation(book, "2").collect()}
    assert rules["few_words"] == (2, 2) and rules["abusive"] == (1, 1) and rules["symbols"] == (0, 0)


def test_filter_keeps_columns_with_clashing_names(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(1, clean, "x", 7), (2, "short", "y", 8)], "doc_id long, text string, Measures string, n_words long")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and kept.collect() == docs.where("doc_id = 1").collect()
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_abusive_words_are_learned_from_labels(spark):
    """Made-up words stand for insults; toxic texts use them with changing endings."""
    rng = random.Random(3)
    prose = lambda: [f"w{rng.randrange(300)}ord" for _ in range(90)]
    insult = lambda: rng.choice(["zorgl", "Äxmur"]) + rng.choice(["", "en", "ish", "s"])
    docs = [(i, " ".join(prose() + ([insult() for _ in range(4)] if i % 4 == 0 else []))) for i in range(400)]
    copied = " ".join(prose() + ["onlyhere"] * 2)
    docs += [(1000 + i, f"{copied} {i}") for i in range(40)] + [(None, "x"), (2000, None), (2001, "")]
    labels = [(i, int(i % 4 == 0)) for i in range(200)] + [(1000 + i, 1) for i in range(40)] + [(None, 1), (2000, 1), (2001, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    stems = quality.abusive_stems(table, known)
    assert stems == ["zorgl", "Äxmur"]
    kept = {r["doc_id"] for r in quality.keep_good(table.where("doc_id between 200 and 399"), abusive=stems).collect()}
    assert kept == {i for i in range(200, 400) if i % 4}
    assert quality.abusive_stems(table, known.limit(0)) == quality.abusive_stems(table.limit(0), known) == []
