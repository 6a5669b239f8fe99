"""The whole preparation on a made-up corpus, with one reason to go for each bad document."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    text = lambda n=120: " ".join(f"word{rng.randrange(10**6)}" for _ in range(n))
    item, passage, base = text(40), text(60), text(300)
    docs = {1: text(), 2: "short", 3: passage + "\n" + text(), 4: text() + "\n" + passage, 5: base, 6: base + " changed", 7: text() + " " + item, 8: text(), 9: None}
    frame = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in docs.items()], "doc_id long, text string, lang string, source string, n_chars long")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 0, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept, seen = frame, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).cache()
        assert kept.columns == frame.columns, name
        seen.append({r["doc_id"] for r in kept.collect()})
    assert seen == [{1, 3, 4, 5, 6, 7, 8}, {1, 3, 4, 5, 6, 7, 8}, {1, 3, 4, 5, 7, 8}, {1, 3, 4, 5, 8}]
    left = {r["doc_id"]: r for r in kept.collect()}
    assert left[4]["text"] == docs[4].split("\n")[0] and left[4]["n_chars"] == len(left[4]["text"])
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 3, 4, 5, 8}
