"""Rolling backtests: chunked folds against a direct fold-by-fold loop, and the fold laws.

The test tables hold boats of a few hundred minutes, so a short training
window (30 minutes, retrained every 7) stands in for the deployed 1080/20.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesforge.operators.backtest import RunConfig, _fit_predict, chunk_rows, fit_windows, run_backtests, saved_models, shared_fits
from seriesforge.plans import forecasting
from seriesforge.session import new_folder

W, V = 30, 7


@pytest.fixture(scope="module")
def features(spark, data_dir):
    return forecasting.features_for(spark, f"{data_dir}/sf0.1").cache()


def direct_loop(pdf, run):
    out = {}
    for boat, g in pdf.groupby("boat_id"):
        g = g.sort_values("r")
        n = len(g)
        x = g[list(run.features)].to_numpy(float)
        y = g["tacking"].to_numpy(float)
        for i in range(max(0, math.ceil((n - W) / V))):
            tr = slice(i * V, i * V + W)
            va = slice(W + i * V, min(W + (i + 1) * V, n))
            pred, _, _ = _fit_predict(run.model, run, x[tr], y[tr], x[va])
            for pos, p in zip(g["pos"].to_numpy()[va], pred):
                out[(boat, int(pos))] = (i, float(p))
    return out


@pytest.mark.parametrize("model,kw", [("logreg", {"reg_c": 100.0}), ("gbt_balanced", {})])
def test_chunked_backtest_equals_direct_loop(features, model, kw):
    run = RunConfig(1, model, tuple(forecasting.DEFAULT.feature_names(3)), W, V, **kw)
    got = run_backtests([(run, features)]).toPandas()
    expected = direct_loop(features.toPandas(), run)
    assert len(expected) > 0
    assert len(got) == len(expected)
    for row in got.itertuples():
        fold, pred = expected[(row.boat_id, row.pos)]
        assert row.fold_id == fold
        assert row.prediction == pred


def test_runs_that_fit_at_the_same_rows_share_models(features):
    names = tuple(forecasting.DEFAULT.feature_names(3))
    runs = [RunConfig(i, "logreg", names, W, v, reg_c=0.1) for i, v in ((1, 1), (2, 5), (3, 10))]
    (members, step, _), = shared_fits([(run, features) for run in runs])
    assert members == runs and step == 10
    assert len(shared_fits([(runs[0], features), (RunConfig(4, "logreg", names, W, 1, reg_c=1.0), features)])) == 2
    together = run_backtests([(run, features) for run in runs]).collect()
    alone = [row for run in runs for row in run_backtests([(run, features)]).collect()]
    assert sorted(together) == sorted(alone) and {row["run_id"] for row in together} == {1, 2, 3}


def test_models_of_boats_are_fitted_by_many_tasks(spark):
    rows = spark.range(1280).selectExpr("id % 64 AS boat_id", "id AS pos", "CAST(id % 3 = 0 AS DOUBLE) AS tacking", "CAST(id % 7 AS DOUBLE) AS a")
    models = fit_windows(rows, RunConfig(1, "logreg", ("a",), 20, 1, reg_c=1.0))
    assert len({row["task"] for row in models.withColumn("task", F.spark_partition_id()).collect()}) > 4


def test_rows_are_copied_a_few_times_only(spark):
    rows = spark.range(3000).selectExpr("1L AS boat_id", "id AS r", "3000L AS n").union(spark.range(1080).selectExpr("2L", "id", "1080L"))
    copies = chunk_rows(rows, RunConfig(0, "logreg", (), 1080, 1)).groupBy("boat_id", "r").count().toPandas()
    assert set(copies["boat_id"]) == {1} and len(copies) == 3000  # boat 2 has no row to forecast
    assert copies["count"].max() <= 6


def test_fold_laws(spark, data_dir):
    folds = forecasting.fold_table(spark, f"{data_dir}/sf0.1", W, V).toPandas()
    feats = forecasting.features_for(spark, f"{data_dir}/sf0.1").select("boat_id", "pos", "r", "n").toPandas()
    assert len(folds) > 0
    assert (folds["n_train"] == W).all()
    assert (folds["train_hi_pos"] < folds["valid_lo_pos"]).all()
    validated = 0
    for f in folds.itertuples():
        b = feats[(feats.boat_id == f.boat_id) & (feats.pos >= f.valid_lo_pos) & (feats.pos <= f.valid_hi_pos)]
        assert len(b) == f.n_valid
        validated += len(b)
    assert validated == int((feats.r >= W).sum())


def test_fold_bounds_equal_training_min_max(spark, data_dir, features):
    names = forecasting.DEFAULT.feature_names(3)[:4]
    b = forecasting.fold_bounds(features, names, W, V).toPandas()
    pdf = features.toPandas()
    assert len(b) > 0
    for row in b.sample(min(len(b), 40), random_state=0).itertuples():
        g = pdf[pdf.boat_id == row.boat_id].sort_values("r")
        window = g[(g.r >= row.fold_id * V) & (g.r < row.fold_id * V + W)][row.feature]
        assert np.isclose(window.min(), row.min_value) and np.isclose(window.max(), row.max_value)


def test_saved_model_forecasts_its_training_window(spark, data_dir):
    folder = new_folder(spark, "models-test")
    first = forecasting.deploy_forecast_model(spark, f"{data_dir}/sf0.01", path=folder).toPandas()
    assert len(first) > 0 and (first["n_train"] == 1080).all()
    p, n = first["n_tacking"], first["n_train"]
    assert (first["f2"] >= 5 * p / (4 * p + n)).all()
    again = forecasting.deploy_forecast_model(spark, f"{data_dir}/sf0.01", path=folder).toPandas()
    assert first.sort_values("boat_id", ignore_index=True).equals(again.sort_values("boat_id", ignore_index=True))
    assert saved_models(spark, folder).count() == len(first)


def test_long_boats_are_forecast_with_the_deployed_window(spark, data_dir):
    run = RunConfig(1, "logreg", tuple(forecasting.DEFAULT.feature_names(3)), 1080, 20, reg_c=100.0)
    long = forecasting.features_for(spark, f"{data_dir}/sf0.01", log="passage_log")
    got = run_backtests([(run, long)]).toPandas()
    sizes = long.groupBy("boat_id").agg(F.first("n").alias("n")).toPandas()
    assert len(got) == (sizes["n"] - 1080).clip(lower=0).sum() > 0
    assert set(got["prediction"]) <= {0.0, 1.0}
