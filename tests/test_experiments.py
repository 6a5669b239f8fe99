"""Experiment runs and model selection on boats that are long enough for a whole training window."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seriesforge.plans import forecasting
from seriesforge.schema import RUN_GRID_SCHEMA
from seriesforge.session import new_folder


@pytest.fixture(scope="module")
def folder(spark, data_dir):
    """A table folder whose log is that of the passages, with two runs to choose from."""
    root = new_folder(spark, "experiment-test")
    source = f"{data_dir}/sf0.01"
    spark.read.parquet(f"{source}/passage_log.parquet").write.parquet(f"{root}/sensor_log.parquet")
    spark.read.parquet(f"{source}/feature_roles.parquet").write.parquet(f"{root}/feature_roles.parquet")
    runs = [(1, "logreg", 0, 1080, 60, "default", 0.1, None, 60, 0), (2, "logreg", 1, 1080, 200, "default", 10.0, None, 60, 0)]
    spark.createDataFrame(runs, RUN_GRID_SCHEMA).write.parquet(f"{root}/run_grid.parquet")
    return root


def test_best_run_of_each_boat_is_fitted_and_saved(spark, folder):
    got = forecasting.model_selection(spark, folder).toPandas()
    assert len(got) > 0 and not got["boat_id"].duplicated().any()
    assert got["trained_to_pos"].notna().all() and set(got["run_id"]) <= {1, 2}


def test_a_rerun_replaces_its_runs(spark, folder):
    out = new_folder(spark, "runs-test")
    first = forecasting.run_experiments(spark, folder, "run_id = 1", out).toPandas()
    assert len(first) == 1 and first["n"][0] > 0
    again = forecasting.run_experiments(spark, folder, "run_id = 1", out).toPandas()
    assert again.equals(first)
    assert forecasting.run_experiments(spark, folder, "run_id = 2", out).agg(F.count("*")).first()[0] == 2
