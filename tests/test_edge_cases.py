"""Inputs at the edge of a definition: constants, one class, angles around north, short series, late readings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seriesforge.functions.columns import circular_mean
from seriesforge.operators.correlation import pair_correlations
from seriesforge.operators.tsa import mackinnon_p
from seriesforge.plans import forecasting
from seriesforge.plans.minutes import score_forecasts
from seriesforge.schema import SENSOR_LOG_SCHEMA
from seriesforge.session import new_folder
from seriesforge.streaming import jobs


def test_correlation_of_a_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 6.0), (None, 5.0, 1.0)], "x double, c double, y double")
    pair = {(r["var_x"], r["var_y"]): r for r in pair_correlations(df.repartition(3), ["x", "c", "y"]).collect()}
    assert len(pair) == 6 and pair["c", "x"]["corr"] is None and pair["c", "x"]["n"] == 3
    assert pair["y", "x"]["corr"] == pytest.approx(1.0)
    assert all(r["corr"] is None and r["n"] == 0 for r in pair_correlations(df.limit(0), ["x", "y"]).collect())


def test_mean_around_north_is_below_360(spark):
    df = spark.createDataFrame([(359.0,), (1.0,)], "d double")
    assert df.agg(circular_mean("d", signed=False)).first()[0] % 360 == pytest.approx(0, abs=1e-9)
    assert df.agg(circular_mean("d", signed=False)).first()[0] < 360


def test_p_value_is_continuous_where_the_polynomials_meet():
    assert mackinnon_p(-1.60) == pytest.approx(mackinnon_p(-1.62), abs=0.02)
    assert 0.95 < mackinnon_p(0.0) < 0.97


def test_groups_without_a_label_are_scored_with_no_rows(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0), (2, None, 1.0)], "boat_id long, tacking double, prediction double")
    assert {r["boat_id"]: r["n"] for r in score_forecasts(df, ["boat_id"]).collect()} == {1: 1, 2: 0, None: 1}


def test_every_fold_weighs_its_whole_window(spark, data_dir):
    w = forecasting.balanced_weights(spark, f"{data_dir}/sf0.1", 30, 7)
    sums = w.groupBy("boat_id", "fold_id").agg(F.sum("n_class").alias("n"))
    assert sums.count() > 0 and sums.where("n != 30").count() == 0


def test_late_readings_are_counted(spark):
    folder = new_folder(spark, "late-test")
    start = dt.datetime(2026, 6, 1)
    for k, minute in enumerate([0, 10, 20, 1, 30, 2]):  # the fourth and the sixth come after their minute is final
        row = {f.name: None for f in SENSOR_LOG_SCHEMA.fields} | {
            "boat_id": 1, "seq": k, "date_time": start + dt.timedelta(minutes=minute), "received_at": start, "source_file": "made-up"}
        spark.createDataFrame([tuple(row.values())], SENSOR_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
    jobs.minute_stream(spark, f"{folder}/landing", f"{folder}/minutes", f"{folder}/checkpoint", files_per_batch=1)
    assert spark.read.parquet(f"{folder}/minutes_late").agg(F.sum("n_late")).first()[0] == 2
