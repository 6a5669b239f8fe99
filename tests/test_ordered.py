"""Block-wise ordered operators against plain pandas over the whole series.

Block sizes far below the series length force many blocks, so every block
edge and the carry between blocks is exercised; the result must not depend
on the block size.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesforge.operators.clean import clean_readings
from seriesforge.operators.ordered import forward_fill, position, positional_lags, previous_row, trailing_time_mean, with_block
from seriesforge.schema import SENSOR_LOG_SCHEMA


def series(spark):
    rng = np.random.default_rng(7)
    rows = []
    for key, n in [(1, 57), (2, 3), (3, 1)]:
        for s in rng.permutation(n):
            v = None if rng.random() < 0.4 else float(rng.integers(0, 100))
            rows.append((key, int(s) * 3, v))
    # leading null of a series and an all-null series
    rows += [(4, 0, None), (4, 3, None), (5, 0, None), (5, 3, 5.0)]
    return spark.createDataFrame(rows, "k long, s long, v double")


@pytest.mark.parametrize("size", [2, 7, 1000])
def test_forward_fill_matches_pandas(spark, size):
    df = with_block(series(spark), "s", size)
    got = forward_fill(df, ["k"], ["s"], "_blk", ["v"]).select("k", "s", "v").toPandas()
    p = series(spark).toPandas().sort_values(["k", "s"])
    p["v"] = p.groupby("k")["v"].ffill()
    m = got.merge(p, on=["k", "s"], suffixes=("", "_e"))
    assert len(m) == len(p)
    assert ((m["v"] == m["v_e"]) | (m["v"].isna() & m["v_e"].isna())).all()


@pytest.mark.parametrize("size", [2, 5, 1000])
def test_position_and_lags_match_pandas(spark, size):
    df = with_block(series(spark), "s", size)
    pos = position(df, ["k"], ["s"], "_blk", "pos", total="n").drop("_blk")
    lagged = positional_lags(pos, ["k"], "pos", ["v"], 3, block_size=size).toPandas()
    p = series(spark).toPandas().sort_values(["k", "s"])
    p["pos"] = p.groupby("k").cumcount()
    p["n"] = p.groupby("k")["s"].transform("size")
    for k in (1, 2, 3):
        p[f"v_lag_{k}"] = p.groupby("k")["v"].shift(k)
    m = lagged.merge(p, on=["k", "s"], suffixes=("", "_e"))
    assert len(m) == len(p)
    assert (m["pos"] == m["pos_e"]).all() and (m["n"] == m["n_e"]).all()
    for k in (1, 2, 3):
        a, e = m[f"v_lag_{k}"], m[f"v_lag_{k}_e"]
        assert ((a == e) | (a.isna() & e.isna())).all()


def test_previous_row_tells_first_row_from_null(spark):
    df = with_block(series(spark), "s", 4)
    got = previous_row(df, ["k"], ["s"], "_blk", ["s", "v"]).toPandas()
    p = series(spark).toPandas().sort_values(["k", "s"])
    p["prev_s_e"] = p.groupby("k")["s"].shift(1)
    m = got.merge(p, on=["k", "s"])
    assert (m["has_prev"] == m["prev_s_e"].notna()).all()
    assert (m.loc[m["has_prev"], "prev_s"] == m.loc[m["has_prev"], "prev_s_e"]).all()


def test_lags_need_no_more_than_one_block_of_halo(spark):
    df = spark.range(0, 20).select(F.lit(1).cast("long").alias("k"), F.col("id").alias("pos"),
                                   F.col("id").cast("double").alias("v"))
    got = positional_lags(df, ["k"], "pos", ["v"], 2, block_size=3).orderBy("pos").toPandas()
    assert got["v_lag_2"].iloc[2:].tolist() == list(np.arange(0, 18, dtype=float))
    assert got["v_lag_2"].iloc[:2].isna().all()


def tasks_of(df) -> int:
    """How many tasks the rows come from."""
    return len({row["task"] for row in df.withColumn("task", F.spark_partition_id()).collect()})


def test_clean_readings_stay_spread_however_small_they_are_packed(spark):
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in SENSOR_LOG_SCHEMA if f.name not in ("boat_id", "seq")]
    log = spark.range(64).select((F.col("id") % 2).alias("boat_id"), (F.col("id") * 1000).alias("seq"), *nothing)
    clean = clean_readings(log, block_size=1000)
    assert clean.count() == 64 and tasks_of(clean) > 4


def test_time_windows_stay_spread_and_reach_over_block_edges(spark):
    rows = spark.range(1280).selectExpr("id % 2 AS k", "id DIV 2 * 10000000 AS us", "CAST(id DIV 2 AS DOUBLE) AS v")
    means = trailing_time_mean(rows, ["k"], "us", "v", 59, "mean", block_seconds=100)
    assert tasks_of(means) > 4
    got = [r["mean"] for r in means.where("k = 1").orderBy("us").collect()]
    assert got == [np.mean(range(max(0, i - 5), i + 1)) for i in range(640)]
