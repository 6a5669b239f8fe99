"""Licence notices in made-up documents, also with changed wording."""

from __future__ import annotations

import random

from seriesforge.llm import licenses


def test_notices_are_found_and_named(spark):
    rng = random.Random(7)
    prose = lambda n: " ".join(rng.choice("the of river stone walks under blue version work free light and this is a by").strip() + rng.choice(["", "en", "ly", "s"]) if rng.random() < 0.3
                               else rng.choice("the of river stone walks under blue version work free light and this is a by".split()) for _ in range(n))
    notices = {1: ("Released under the MIT license", "MIT"), 2: ("licensed under CC BY-NC 4.0", "CC-BY-NC"),
               3: ("This work is licensed under the GNU General Public License, v2.", "GPL"),
               4: ("Code here is licensed under the Apache License, Version 2.0; see NOTICE.", "Apache-2.0")}
    docs = [(i, "\n".join([prose(30), notices[i][0], prose(5)] if i in notices else [prose(20), "", prose(60)])) for i in range(400)]
    docs += [(1000, None), (1001, ""), (None, "Licensed under the Mozilla Public License 2.0.")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r["doc_id"], r["paragraph"], r["family"]) for r in licenses.scan(table).collect()}
    assert found == {(i, 1, family) for i, (_, family) in notices.items()} | {(None, 0, "MPL-2.0")}


def test_a_table_of_notices_only(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License."), (2, "Licensed under the Apache License, Version 2.0."), (2, "Licensed under the Apache License, Version 2.0.")],
                                 "doc_id long, text string")
    found = sorted((r["doc_id"], r["family"]) for r in licenses.scan(docs).collect())
    assert found == [(1, "MIT"), (2, "Apache-2.0"), (2, "Apache-2.0")]
    assert licenses.scan(docs.limit(0)).count() == 0


def test_long_lines_are_learned_from_too(spark):
    rng = random.Random(3)
    # Made-up prose of the words that notices have, in lines of more than 2,000 characters.
    words = "this work is free software under the general public terms of version source code project commons attribution international mozilla apache".split()
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words, k=400))) for i in range(200)] + [(200, "Released under the MIT License.")], "doc_id long, text string")
    assert [(r["doc_id"], r["family"]) for r in licenses.scan(docs).collect()] == [(200, "MIT")]
