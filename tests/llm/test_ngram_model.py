"""The bigram automaton against plain counts, and against unigrams on held-out text."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from seriesforge.llm import ngram_model


def read(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + ["</s>"]


def test_scores_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "BLOCK_BYTES", 60)  # many blocks
    texts = ["The cat sat", "the Cat ran off", None, "", "cat cat\tcat É é", "a new dog sat on the cat", "the cat sat"] * 3
    docs = spark.createDataFrame([(i // 2, t, i % 7 != 3) for i, t in enumerate(texts)], "doc_id long, text string, use boolean")
    found = ngram_model.score_texts(docs, F.col("use")).collect()

    learned = [read(t) for i, t in enumerate(texts) if i % 7 != 3]
    one = Counter(w for t in learned for w in t)
    two = Counter(pair for t in learned for pair in zip(["<s>", *t], t))
    n, types, k = sum(one.values()), len(one), ngram_model.PRIOR
    root = lambda w: (one[w] + 1) / (n + types + 1)
    of_state = lambda s: len(learned) if s == "<s>" else one[s]
    wanted = []
    for i, text in enumerate(texts):
        t = read(text)
        score = sum(math.log10((two[s, w] + k * root(w)) / (of_state(s) + k)) for s, w in zip(["<s>", *t], t))
        wanted.append((i // 2, i % 7 == 3, len(t), sum(one[w] > 0 for w in t), n, round(sum(math.log10(root(w)) for w in t), 6), round(score, 6)))
    assert sorted((*tuple(r)[:5], round(r[5], 6), round(r[6], 6)) for r in found) == sorted(wanted)


def test_automaton_predicts_held_out_text_better_than_unigrams(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    total = (ngram_model.score_texts(docs, F.col("doc_id") % 5 != 0).where("held_out")
             .agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first())
    assert total["score"] > total["base"]


def test_no_documents(spark):
    assert ngram_model.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0
