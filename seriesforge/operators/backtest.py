"""Rolling retrain-and-forecast backtests as one Spark job.

Fold i of a boat trains on feature rows r in [i*v, i*v + W) and validates
rows [W + i*v, min(W + (i+1)*v, N)).  Exploding rows to every fold would copy
each row W/v times.  Instead K consecutive folds form a chunk whose rows are
[c*K*v, W + (c+1)*K*v): each row lands in about 1 + W/(K*v) chunks, and a
chunk never holds more than W + K*v rows, however long the series is.  K is
chosen so that this is about 5 chunks at most, also if folds are one row apart.
Series without a validation row have no folds, so none of their rows are copied.
Chunks are grouped by (run, boat, chunk) and fitted with numpy inside the
task (`applyInPandas`), one model per fold, from scratch.
"""

from __future__ import annotations

import json
import math
import pickle
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shuffle_partitions, workers_can_import
from ..schema import BOAT, LABEL, MINUTE, POS
from . import learners


@dataclass(frozen=True)
class RunConfig:
    """One backtest configuration: model, windows and feature columns."""

    run_id: int
    model: str  # logreg | gbt_weighted | gbt_balanced
    features: tuple[str, ...]
    train_window: int = 1080
    valid_window: int = 20
    reg_c: float | None = None
    pos_weight: float | None = None
    pca_components: int = 0
    horizon: int = 0  # positions between a row and its label; later labels aren't known yet when a fold is fitted
    params: dict = field(default_factory=dict)


#: Validation rows of a chunk, as a part of its training window: more of them need fewer copies of rows, less of them give more tasks.
SPAN = 1 / 4


def folds_per_chunk(train_window: int, valid_window: int) -> int:
    """K so that a chunk's K*v validation rows are a quarter of its W training rows."""
    return max(1, math.ceil(SPAN * train_window / valid_window))


def chunk_rows(features: DataFrame, run: RunConfig, step: int | None = None) -> DataFrame:
    """Assign each feature row to every chunk of K folds that needs it (train or validate).

    With `step`, folds are taken to be that many rows apart.
    """
    w, v = run.train_window, step or run.valid_window
    span = folds_per_chunk(w, v) * v
    r = F.col("r")
    lo = F.greatest(F.lit(0), F.ceil((r - w - span + 1) / span)).cast("long")
    hi = F.least(F.floor(r / span), F.floor((F.col("n") - w - 1) / span)).cast("long")
    return features.where((F.col("n") > w) & (lo <= hi)).withColumn("_chunk", F.explode(F.sequence(lo, hi)))


def _fit_predict(model: str, run: RunConfig, xtr, ytr, xva, before: tuple | None = None):
    """Fit one fold and return (0/1 predictions, probabilities, fitted model).

    `before` is the fitted model of a fold with nearly the same rows, from which the search for a logistic model starts.
    """
    lo, hi = learners.minmax_fit(xtr)
    xtr_s, xva_s = learners.minmax_apply(xtr, lo, hi), learners.minmax_apply(xva, lo, hi)
    if model == "logreg":
        start = learners.rescaled(before[0], before[1:], (lo, hi)) if before else None
        m = learners.fit_logistic(xtr_s, ytr, run.reg_c if run.reg_c is not None else 1.0,
                                  learners.balanced_weights(ytr), start=start)
    elif model == "gbt_balanced":
        m = learners.fit_gbt(xtr_s, ytr, learners.balanced_weights(ytr), learners.GBT_BALANCED)
    elif model == "gbt_weighted":
        pw = run.pos_weight if run.pos_weight is not None else 5.0
        m = learners.fit_gbt(xtr_s, ytr, np.where(ytr == 1, pw, 1.0), learners.GBT_WEIGHTED)
    else:
        raise ValueError(f"unknown model {model}")
    p = m.proba(xva_s) if xva_s.shape[0] else np.zeros(0)
    return (p >= 0.5).astype(float), p, (m, lo, hi)


FORECAST_DTYPES = {"run_id": "int64", BOAT: "int64", MINUTE: "datetime64[us]", POS: "int64", "fold_id": "int64",
                   LABEL: "float64", "prediction": "float64"}


def _empty(dtypes: dict[str, str]) -> pd.DataFrame:
    """A frame with no rows but typed columns, so Arrow can convert it to the declared schema."""
    return pd.DataFrame({c: pd.Series([], dtype=t) for c, t in dtypes.items()})


FORECAST_SCHEMA = "run_id long, boat_id long, minute timestamp_ntz, pos long, fold_id long, tacking double, prediction double"


def shared_fits(runs: list[tuple[RunConfig, DataFrame]]) -> list[tuple[list[RunConfig], int, DataFrame]]:
    """Runs that differ only in how often they fit, with the rows after which all their folds begin together, and their features.

    Folds that begin at the same row have the same training window, and so the same model.
    """
    alike: dict[tuple, tuple[list[RunConfig], DataFrame]] = {}
    for run, features in runs:
        alike.setdefault((id(features), json.dumps(asdict(replace(run, run_id=0, valid_window=0)))), ([], features))[0].append(run)
    out = []
    for members, features in alike.values():
        step = math.lcm(*[run.valid_window for run in members])
        together = step <= members[0].train_window  # else chunks would get long
        out += [(members, step, features)] if together else [([run], run.valid_window, features) for run in members]
    return out


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal rows by keys to many tasks: groups are small in bytes but slow to fit, and Spark would join them into few tasks by size."""
    return rows.repartition(max(4 * rows.sparkSession.sparkContext.defaultParallelism, shuffle_partitions(rows.sparkSession)), *keys)


def run_backtests(runs: list[tuple[RunConfig, DataFrame]]) -> DataFrame:
    """Forecast rows of every run: one row per validation row, prediction 0/1.

    Each run comes with its feature table: boat_id, minute, pos, r, n (feature
    rows of the boat), tacking and the feature columns that the run names.  The
    features travel as one array, so runs of any width share a table.  With a
    boolean column `refit`, only folds that validate a row where it holds are
    fitted; rows that these folds don't use may be missing.
    """
    shared = shared_fits(runs)
    by_id = {members[0].run_id: (members, step) for members, step, _ in shared}
    parts = [chunk_rows(features.select(F.lit(members[0].run_id).cast("long").alias("run_id"), BOAT, MINUTE, POS, "r", "n", LABEL,
                                        F.array(*members[0].features).alias("_x"),
                                        (F.col("refit") if "refit" in features.columns else F.lit(True)).alias("_fit")), members[0], step)
             for members, step, features in shared]
    rows = reduce(DataFrame.union, parts)

    def fit_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
        members, step = by_id[int(pdf["run_id"].iloc[0])]
        run = members[0]
        w = run.train_window
        span = folds_per_chunk(w, step) * step
        first = int(pdf["_chunk"].iloc[0]) * span
        n = int(pdf["n"].iloc[0])
        pdf = pdf.sort_values("r")
        r = pdf["r"].to_numpy()
        x = np.stack(pdf["_x"].to_numpy())
        y = pdf[LABEL].to_numpy(dtype=float)
        pos, fit = pdf[POS].to_numpy(), pdf["_fit"].to_numpy(dtype=bool)
        window = learners.MovingWindow(x) if run.pca_components else None
        before = None
        out = []
        for start in sorted({i for m in members for i in range(first, min(first + span, n - w), m.valid_window)}):
            valid = [(m, np.flatnonzero((r >= start + w) & (r < start + w + m.valid_window))) for m in members if start % m.valid_window == 0]
            valid = [(m, va) for m, va in valid if fit[va].any()]
            if not valid:
                continue
            longest = max((va for _, va in valid), key=len)
            tr = (r >= start) & (r < start + w) & (pos + run.horizon <= pos[longest[0]])
            xtr, xva = x[tr], x[longest]
            if window:
                window.move(start - r[0], start + w - r[0])
                mean, axes = window.principal_axes(run.pca_components)
                xtr, xva = (xtr - mean) @ axes, (xva - mean) @ axes
            pred, _, fitted = _fit_predict(run.model, run, xtr, y[tr], xva, before)
            if run.model == "logreg" and not window:
                before = fitted if fitted[0].constant is None else None
            out += [(m.run_id, start // m.valid_window, va, pred[: len(va)]) for m, va in valid]
        if not out:
            return _empty(FORECAST_DTYPES)
        ids, folds, places, pred = zip(*out)
        sizes = [len(va) for va in places]
        res = pdf.iloc[np.concatenate(places)][[BOAT, MINUTE, POS, LABEL]]
        res = res.assign(run_id=np.repeat(ids, sizes), fold_id=np.repeat(folds, sizes), prediction=np.concatenate(pred))
        return res[["run_id", BOAT, MINUTE, POS, "fold_id", LABEL, "prediction"]]

    workers_can_import(rows.sparkSession)
    return spread(rows, "run_id", BOAT, "_chunk").groupBy("run_id", BOAT, "_chunk").applyInPandas(fit_chunk, FORECAST_SCHEMA)


def fold_bounds(features: DataFrame, names: list[str], train_window: int, valid_window: int) -> DataFrame:
    """Per (boat, fold, feature): min and max over the fold's training rows.

    Computed inside the same bounded chunks as the backtest, with an O(n)
    sliding min/max per chunk.
    """
    run = RunConfig(0, "logreg", tuple(names), train_window, valid_window)
    rows = chunk_rows(features.select(BOAT, "r", "n", *names), run)
    w, v = train_window, valid_window
    k = folds_per_chunk(w, v)

    def bounds(pdf: pd.DataFrame) -> pd.DataFrame:
        chunk = int(pdf["_chunk"].iloc[0])
        n = int(pdf["n"].iloc[0])
        boat = int(pdf[BOAT].iloc[0])
        pdf = pdf.sort_values("r")
        r = pdf["r"].to_numpy()
        x = pdf[names].to_numpy(dtype=float)
        n_folds = max(0, math.ceil((n - w) / v))
        folds = [i for i in range(chunk * k, min((chunk + 1) * k, n_folds))]
        if not folds:
            return _empty({BOAT: "int64", "fold_id": "int64", "feature": "object", "min_value": "float64",
                           "max_value": "float64"})
        r0 = int(r[0])
        mins, maxs = learners.sliding_minmax(x, w)
        idx = np.array([i * v - r0 for i in folds])
        recs = {
            BOAT: np.repeat(boat, len(folds) * len(names)),
            "fold_id": np.repeat(folds, len(names)),
            "feature": np.tile(names, len(folds)),
            "min_value": mins[idx].ravel(),
            "max_value": maxs[idx].ravel(),
        }
        return pd.DataFrame(recs)

    schema = f"{BOAT} long, fold_id long, feature string, min_value double, max_value double"
    workers_can_import(rows.sparkSession)
    return rows.groupBy(BOAT, "_chunk").applyInPandas(bounds, schema)


def final_models(features: DataFrame, run: RunConfig) -> DataFrame:
    """Importance or coefficient of each feature in the model of each boat's last fold: boat_id, feature, weight."""
    w, v = run.train_window, run.valid_window
    last = F.greatest(F.ceil((F.col("n") - w) / v) - 1, F.lit(-1))
    rows = features.where(F.col("n") > w).where(
        (F.col("r") >= last * v) & (F.col("r") < last * v + w)
    )
    names = F.array(*[F.lit(f) for f in run.features])
    return fit_windows(rows, run).select(BOAT, F.explode(F.map_from_arrays(names, "weights")).alias("feature", "weight"))


MODEL_SCHEMA = f"{BOAT} long, max_pos long, config string, weights array<double>, model binary"


def fit_windows(rows: DataFrame, run: RunConfig) -> DataFrame:
    """Fit one model per boat on the given rows.

    One row per boat: last training position, configuration as JSON, split-gain
    importance (trees) or coefficient (logistic regression) of each feature, and
    the model with its scaling bounds, serialised.
    """
    config = json.dumps(asdict(run))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        boat = int(pdf[BOAT].iloc[0])
        x = pdf[list(run.features)].to_numpy(dtype=float)
        y = pdf[LABEL].to_numpy(dtype=float)
        _, _, (m, lo, hi) = _fit_predict(run.model, run, x, y, x[:0])
        weight = m.coef if run.model == "logreg" else m.importance
        blob = pickle.dumps((m, lo, hi, list(run.features)))
        return pd.DataFrame({BOAT: [boat], "max_pos": [int(pdf[POS].max())], "config": [config],
                             "weights": [np.asarray(weight, dtype=float)], "model": [blob]})

    workers_can_import(rows.sparkSession)
    return spread(rows, BOAT).groupBy(BOAT).applyInPandas(fit, MODEL_SCHEMA)


def save_models(models: DataFrame, path: str) -> None:
    """Store one model per boat; saving again replaces the models of the boats given and leaves the others."""
    (models.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BOAT).parquet(path))


def saved_models(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def score_with_models(rows: DataFrame, models: DataFrame, block_size: int = 1 << 14) -> DataFrame:
    """Probability and 0/1 prediction for feature rows with each boat's saved model.

    Rows are cut into (boat, block) groups; each group meets its boat's model
    through a cogroup, so a model travels once per group, not once per row.
    """
    blk = F.floor(F.col(POS) / block_size).cast("long")
    left = rows.withColumn("_b", blk)
    # Fresh column ids on the model side keep the two cogroup inputs apart.
    keys = rows.select(F.col(BOAT).alias("_mb"), blk.alias("_mblk")).distinct()
    saved = models.select(F.col(BOAT).alias("_mb"), "model").dropDuplicates(["_mb"])
    right = keys.join(saved, "_mb").select(F.col("_mb").alias(BOAT), F.col("_mblk").alias("_b"), "model")

    def score(pdf: pd.DataFrame, mdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty or mdf.empty:
            return _empty({BOAT: "int64", MINUTE: "datetime64[us]", "score": "float64", "prediction": "float64"})
        m, lo, hi, names = pickle.loads(mdf["model"].iloc[0])
        x = learners.minmax_apply(pdf[names].to_numpy(dtype=float), lo, hi)
        p = m.proba(x)
        return pd.DataFrame({BOAT: pdf[BOAT].to_numpy(), MINUTE: pdf[MINUTE].to_numpy(),
                             "score": p, "prediction": (p >= 0.5).astype(float)})

    workers_can_import(left.sparkSession)
    return left.groupBy(BOAT, "_b").cogroup(right.groupBy(BOAT, "_b")).applyInPandas(
        score, f"{BOAT} long, {MINUTE} timestamp_ntz, score double, prediction double"
    )
