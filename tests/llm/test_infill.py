"""Transformed texts against plain slicing, and an exact round trip."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from seriesforge.llm import infill

TEXTS = [None, "", "a", "two words", "é😀x\n\r\n  $1 \\2 end", "holds <S> itself", "<", "<P", "S>M>P>", "x" * 2500 + "😀", "\n" * 1000, "line\n" * 900]


def plain(doc_id: int | None, text: str | None) -> tuple:
    text, digest = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    p, m, s = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}"
    return len(text), "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}"


def test_equals_plain_slicing_and_restores(spark):
    data = [(i, TEXTS[i % len(TEXTS)], "n") for i in range(20 * len(TEXTS))] + [(None, "no id", "n"), (3, "two words", "n"), (3, "two words", "n")]
    docs = spark.createDataFrame(data, "doc_id long, text string, n string")
    found = infill.fill_in_middle(docs).withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    by_row = lambda rows: sorted(rows, key=repr)
    assert by_row((r["doc_id"], *r[1:6]) for r in found) == by_row((i, *plain(i, t)) for i, t, _ in data)
    assert by_row(r["back"] for r in found) == by_row(t or "" for _, t, _ in data)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_other_sentinels(spark):
    marks = infill.Sentinels("[$1", "[\\2", "[.*")
    docs = spark.createDataFrame([(i, "some text [ $1") for i in range(30)], "doc_id long, text string")
    found = infill.fill_in_middle(docs, 0, 50, sentinels=marks)
    assert {r[0] for r in found.select(infill.restored(F.col("output"), F.col("form"), marks)).collect()} == {"some text [ $1"}
    assert {r["form"] for r in found.collect()} == {"psm", "spm"}
