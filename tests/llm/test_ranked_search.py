"""Rankings against scores worked out one document at a time; early stops against full sums."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from seriesforge.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in sorted(set(items), key=repr):
        scores = []
        for i, c in held:
            m = 50 + 50 * c.total() * n_docs // n_terms
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            scores += [(-s, -1 if i is None else i, i)] * (s > 0)
        out += [(item, r, i, -s) for r, (s, _, i) in enumerate(sorted(scores, key=lambda x: x[:2])[:k], 1)]
    return out


def test_equals_plain_scores(spark):
    rng = random.Random(1)
    vocabulary = [f"w{int(rng.paretovariate(0.4)) % 300}" for _ in range(2000)] + ["Éa", "éa", "X", "x"]
    text = lambda n: " .,\n"[rng.randrange(4)].join(rng.choice(vocabulary) for _ in range(n))
    docs = [(i, text(rng.randrange(80))) for i in range(700)] + [(1000 + i, "w1 w2 same text") for i in range(90)]
    docs += [(None, "w1 x"), (None, None), (2000, None), (2001, ""), (2002, "-- !"), (5, "w3 w4"), (2003, "w1 x " * 30_000)]
    items = [(i, text(12)) for i in range(12)] + [(20, None), (21, ""), (22, "nowhere"), (23, "w1 W2 same"), (23, "w5 w5 w6"), (23, "w5 w5 w6"), (None, "w7 x")]
    frame = spark.createDataFrame([(*d, 1, "a") for d in docs], "doc_id long, text string, score int, item string").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = [tuple(r) for r in ranked_search.best_matches(frame, asked, 50).collect()]
    assert sorted(found, key=repr) == sorted(plain(docs, items, 50), key=repr)
    assert ranked_search.best_matches(frame, asked.limit(0)).count() == 0
    assert ranked_search.best_matches(frame.limit(0), asked).count() == 0


def test_lists_read_from_the_top_give_full_sums():
    rng = np.random.default_rng(2)
    for n in (1, 40, 3000):
        lists = [np.sort(rng.choice(n, rng.integers(1, n + 1), replace=False)) for _ in range(6)]
        impacts = [-np.sort(-rng.integers(0, 50, len(x))) for x in lists]
        for x in lists:
            rng.shuffle(x)
        total = np.zeros(n, np.int64)
        for x, y in zip(lists, impacts):
            total[x] += y
        last = np.cumsum([len(x) for x in lists])
        for least in (0, 120):
            found, score = ranked_search.best_of_lists(np.concatenate(lists), np.concatenate(impacts), np.r_[0, last[:-1]], last, n, 7, least)
            expected = [i for i in np.lexsort((np.arange(n), -total)) if total[i] >= max(least, 1)][:7]
            assert found.tolist() == expected and score.tolist() == total[expected].tolist()
