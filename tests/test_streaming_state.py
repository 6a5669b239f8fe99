"""What streams remember: records seen long ago, through repeated batches and stored snapshots."""

from __future__ import annotations

from seriesforge.schema import ALERTS_SCHEMA
from seriesforge.session import new_folder
from seriesforge.streaming import jobs


def test_late_copies_are_dropped_and_repeated_batches_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(jobs, "SNAPSHOT_BATCHES", 3)
    folder = new_folder(spark, "unseen-test")
    table, seen = f"{folder}/t", f"{folder}/seen"
    batch = lambda *seqs: spark.createDataFrame([(1, s) for s in seqs] + [(2, s + 70_000) for s in seqs], "boat_id long, seq long")
    batches = [(0, 1, 2, 2), (2, 3), (32_767, 32_768, 0), (1, 4), (5,), (0, 3, 32_768), (6, 4), (2, 5, 32_767), (7, 1, 6)]
    expected, known = {}, set()
    for k, seqs in enumerate(batches):
        jobs.append_unseen(batch(*seqs), k, table, seen)
        if k in (3, 4):  # done again, as after a stop
            jobs.append_unseen(batch(*seqs), k, table, seen)
        expected[k] = set(seqs) - known
        known |= set(seqs)
    stored = spark.read.schema("boat_id long, seq long, batch_id long").parquet(table).collect()
    assert sorted((r["batch_id"], r["boat_id"], r["seq"]) for r in stored) == sorted(
        (k, b, s + (b - 1) * 70_000) for k, seqs in expected.items() for s in seqs for b in (1, 2))


def test_a_batch_opens_one_partition_of_state_per_core(spark, tmp_path):
    spark.createDataFrame([(1, 7, None, None, "a", 0.5, 1.0)], ALERTS_SCHEMA).write.parquet(str(tmp_path / "landed"))
    usual = spark.conf.get(jobs.PARTITIONS)
    spark.conf.set(jobs.PARTITIONS, 50)
    try:
        query = jobs.alert_monitor_stream(spark, *[str(tmp_path / name) for name in ("landed", "counts", "checkpoint")])
        assert spark.conf.get(jobs.PARTITIONS) == "50"
    finally:
        spark.conf.set(jobs.PARTITIONS, usual)
    state = query.recentProgress[0]["stateOperators"]
    assert len(state) == 2 and {s["numShufflePartitions"] for s in state} == {spark.sparkContext.defaultParallelism}
