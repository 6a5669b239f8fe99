"""Fleet models: boats unseen in training are scored well, and their own labels play no part."""

from __future__ import annotations

from pyspark.sql import functions as F

from seriesforge.plans import fleet_models
from seriesforge.plans.minutes import score_forecasts


def test_unseen_boats_are_forecast(spark, data_dir):
    got = fleet_models.fleet_model_holdout(spark, f"{data_dir}/sf0.001").persist()
    assert got.where("fold_id <> boat_id % 3 OR NOT score BETWEEN 0 AND 1 OR prediction <> CAST(score >= 0.5 AS INT)").count() == 0
    score = lambda df: score_forecasts(df, ["fold_id"]).where("fold_id IS NULL").first()["f2"]
    assert score(got) >= 2 * score(got.withColumn("prediction", F.lit(1.0))) > 0


def test_one_class_is_predicted(spark, tmp_path):
    rows = spark.range(40).selectExpr("CAST(id AS DOUBLE) AS x", "1.0D AS c", "0.0D AS tacking")
    for label in (0.0, 1.0):
        known = rows.withColumn("tacking", F.lit(label))
        model = fleet_models.fit_fleet_model(known, ["x", "c"], f"{tmp_path}/{label}", trees=2)
        assert {r["prediction"] for r in fleet_models.score_with_fleet_model(model, known).collect()} == {label}
