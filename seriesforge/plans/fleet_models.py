"""Forecast models trained on many boats at once, for boats that have no labels yet.

A boat's own model needs weeks of labelled minutes.  A fleet model learns from
all other boats, so its training rows grow with the fleet; it is fitted by Spark
ML over the whole cluster and saved as a pipeline that other jobs can load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import BOAT, LABEL, MINUTE
from ..session import new_folder
from .forecasting import DEFAULT, LAGS, features_for

#: Groups that the boats are dealt into; each is scored by a model that hasn't seen it.
GROUPS = 3


def fit_fleet_model(rows: DataFrame, features: Sequence[str], path: str, trees: int = 20, depth: int = 4, seed: int = 0) -> PipelineModel:
    """Fit boosted trees on the rows of many boats, save them with their scaling bounds, and load what was saved.

    Both classes weigh the same in total.  Rows of one class only give a model
    that always predicts it.  At least one row is needed.
    """
    counts = {r[LABEL]: r["count"] for r in rows.groupBy(LABEL).count().collect()}
    weight = F.lit(0.0)
    for label, n in counts.items():
        weight = F.when(F.col(LABEL) == label, sum(counts.values()) / (2 * n)).otherwise(weight)
    steps = [VectorAssembler(inputCols=list(features), outputCol="values"), MinMaxScaler(inputCol="values", outputCol="features"),
             GBTClassifier(labelCol=LABEL, weightCol="weight", maxIter=trees, maxDepth=depth, stepSize=0.2, seed=seed)]
    Pipeline(stages=steps).fit(rows.select(*features, LABEL, weight.alias("weight"))).write().overwrite().save(path)
    return PipelineModel.load(path)


def score_with_fleet_model(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The rows with score, the probability of tacking, and prediction, 1 where that is 0.5 or more."""
    scored = model.transform(rows).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*rows.columns, "score", (F.col("score") >= 0.5).cast("double").alias("prediction"))


def fleet_model_holdout(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Score every boat with a model trained on the boats of the other groups only."""
    path = path or new_folder(spark, "fleet-models")
    names = DEFAULT.feature_names(LAGS)
    rows = features_for(spark, root, log="passage_log").withColumn("fold_id", F.col(BOAT) % GROUPS)
    held = {r["fold_id"] for r in rows.select("fold_id").distinct().collect()}
    scored = rows.limit(0).select(BOAT, MINUTE, "fold_id", LABEL, F.lit(0.0).alias("score"), F.lit(0.0).alias("prediction"))
    for group in sorted(held):
        if held - {group}:
            model = fit_fleet_model(rows.where(F.col("fold_id") != group), names, f"{path}/without-group-{group}")
            own = score_with_fleet_model(model, rows.where(F.col("fold_id") == group))
            scored = scored.unionByName(own.select(*scored.columns))
    return scored
