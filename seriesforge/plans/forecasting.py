"""Rolling tack forecasts: folds, scaling bounds, class weights, backtests,
model explanations, scoring of unlabelled minutes and the experiment grid.

Defaults follow the deployed set-up: 3 lags, a 1080-minute training window,
retraining every 20 minutes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import classification_metrics, confusion_counts, fbeta
from ..operators.backtest import (
    FORECAST_SCHEMA,
    RunConfig,
    final_models,
    fit_windows,
    fold_bounds,
    saved_models,
    save_models,
    run_backtests,
    score_with_models,
)
from ..operators.features import FeatureSpec, feature_table, spec_from_roles
from ..operators.ordered import POS_BLOCK, position, running_sum
from ..operators.resample import minute_table as build_minute_table
from ..operators.clean import filled_readings
from ..schema import BOAT, CATEGORICAL, EXTRA_MINUTE, LABEL, MINUTE, NUMERIC, POS
from ..session import cut_lineage, new_folder
from ..sources import tables

W, V, LAGS = 1080, 20, 3
DEFAULT = FeatureSpec()


def minutes_for(spark: SparkSession, root: str, spec: FeatureSpec, log: str = "sensor_log") -> DataFrame:
    """Minute table with the columns a feature spec needs."""
    return build_minute_table(filled_readings(tables.read_table(spark, root, log)), numeric=spec.minute_numeric(),
                              categorical=CATEGORICAL)


def features_for(spark: SparkSession, root: str, spec: FeatureSpec = DEFAULT, n_lags: int = LAGS,
                 horizon: int = 0, with_label: bool = True, log: str = "sensor_log") -> DataFrame:
    """The feature table of a spec, materialised in the shared checkpoint folder.

    So is the far smaller minute table, which it uses more than once: the log is read and filled only for that.
    """
    return cut_lineage(feature_table(cut_lineage(minutes_for(spark, root, spec, log)), spec, n_lags, with_label, horizon))


def fold_table(spark: SparkSession, root: str, w: int = W, v: int = V) -> DataFrame:
    """Each boat's folds: first/last training and validation positions and row counts."""
    f = features_for(spark, root).select(BOAT, POS, "r", "n")
    val = f.where(F.col("r") >= w).withColumn("fold_id", F.floor((F.col("r") - w) / v).cast("long"))
    valid = val.groupBy(BOAT, "fold_id").agg(
        F.min(POS).alias("valid_lo_pos"), F.max(POS).alias("valid_hi_pos"), F.count(F.lit(1)).alias("n_valid")
    )
    lo = f.select(BOAT, F.col("r").alias("_lo_r"), F.col(POS).alias("train_lo_pos"))
    hi = f.select(BOAT, F.col("r").alias("_hi_r"), F.col(POS).alias("train_hi_pos"))
    j = (
        valid.withColumn("_lo_r", F.col("fold_id") * v).withColumn("_hi_r", F.col("fold_id") * v + w - 1)
        .join(lo, [BOAT, "_lo_r"]).join(hi, [BOAT, "_hi_r"])
    )
    return j.select(BOAT, "fold_id", "train_lo_pos", "train_hi_pos", "valid_lo_pos", "valid_hi_pos",
                    F.lit(w).cast("long").alias("n_train"), "n_valid")


def fold_minmax_bounds(spark: SparkSession, root: str, w: int = W, v: int = V) -> DataFrame:
    """Per fold and feature, min and max over the fold's training rows (the scaling bounds)."""
    return fold_bounds(features_for(spark, root), DEFAULT.feature_names(LAGS), w, v)


def balanced_weights(spark: SparkSession, root: str, w: int = W, v: int = V) -> DataFrame:
    """Per fold and class present in its training rows: count and n_train / (2 * count)."""
    return window_weights(cut_lineage(features_for(spark, root).select(BOAT, "r", "n", LABEL)), w, v)


def window_weights(rows: DataFrame, w: int, v: int) -> DataFrame:
    """The same for given rows with r, their number within the boat, and n, the boat's number of rows.

    The tacking rows of a window are those up to its last row, minus those
    before its first.  So only the rows at the edges of windows are looked at,
    each for the one fold that begins after it and the one that ends with it.
    """
    block = F.floor(F.col("r") / POS_BLOCK).cast("long")
    counted = running_sum(rows.withColumn("_rb", block), [BOAT], ["r"], "_rb", (F.col(LABEL) == 1).cast("long"), "_upto")
    after = F.col("r") + 1
    edge = lambda place, sign: F.when((place >= 0) & (place % v == 0) & (F.floor(place / v) < F.ceil((F.col("n") - w) / v)),
                                      F.struct(F.floor(place / v).alias("fold_id"), (sign * F.col("_upto")).alias("ones")))
    edges = counted.where(F.col("n") > w).select(BOAT, F.explode(F.filter(F.array(edge(after - w, 1), edge(after, -1)), lambda e: e.isNotNull())).alias("e"))
    ones = edges.groupBy(BOAT, "e.fold_id").agg(F.sum("e.ones").alias("_ones"))
    classes = F.array(F.struct(F.lit(0.0).alias(LABEL), (w - F.col("_ones")).alias("n_class")), F.struct(F.lit(1.0).alias(LABEL), F.col("_ones").alias("n_class")))
    return ones.select(BOAT, "fold_id", F.inline(classes)).where(F.col("n_class") > 0).withColumn("weight", F.lit(float(w)) / (2.0 * F.col("n_class")))


def _single(spark: SparkSession, root: str, run: RunConfig, log: str = "sensor_log") -> DataFrame:
    """Run a backtest, write its forecasts, and read them from there."""
    return stored_forecasts(run_backtests([(run, features_for(spark, root, log=log))]), new_folder(spark, "backtest")).drop("run_id")


def stored_forecasts(forecasts: DataFrame, path: str) -> DataFrame:
    """Write forecasts by run, replacing these runs only; the result has all runs of the path."""
    write_run_partition(forecasts, path)
    return forecasts.sparkSession.read.schema(forecasts.schema).parquet(path).select(*forecasts.columns)


def _run(model: str, run_id: int = 0, **kw) -> RunConfig:
    return RunConfig(run_id, model, tuple(DEFAULT.feature_names(LAGS)), W, V, **kw)


def backtest_logreg(spark: SparkSession, root: str, log: str = "sensor_log") -> DataFrame:
    """Rolling L2 logistic regression, balanced weights, C = 100."""
    return _single(spark, root, _run("logreg", reg_c=100.0), log)


def backtest_gbt_balanced(spark: SparkSession, root: str) -> DataFrame:
    """Rolling boosted trees with balanced class weights."""
    return _single(spark, root, _run("gbt_balanced"))


def backtest_gbt_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Rolling boosted trees, positives weighted 5:1, early stopping on F2 of rounded scores."""
    return _single(spark, root, _run("gbt_weighted", pos_weight=5.0))


def pca_backtest(spark: SparkSession, root: str, components: int = 60) -> DataFrame:
    """Rolling logistic regression (C = 100) on the 60 leading principal components of each training window."""
    return _single(spark, root, _run("logreg", reg_c=100.0, pca_components=components))


def write_forecasts(spark: SparkSession, root: str, run_id: int = 1, path: str | None = None) -> DataFrame:
    """Export the boosted-tree forecasts of a run with their minute times, partitioned by run_id.

    Rerunning replaces only that run's partition; other runs stay.
    """
    features = features_for(spark, root)
    times = features.select(BOAT, MINUTE, "first_ts")
    out = run_backtests([(_run("gbt_balanced"), features)]).join(times, [BOAT, MINUTE]).select(
        F.lit(run_id).cast("long").alias("run_id"), BOAT, MINUTE, "first_ts", F.col("prediction").alias("tacking_pred")
    )
    return stored_forecasts(out, path or new_folder(spark, "forecasts")).where(F.col("run_id") == run_id)


def write_run_partition(df: DataFrame, path: str) -> None:
    """Write df partitioned by run_id, replacing only the run partitions present in df."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(path))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Split-gain importance of each feature in each boat's last-fold boosted-tree model, top = 1."""
    m = final_models(features_for(spark, root), _run("gbt_balanced"))
    w = Window.partitionBy(BOAT)
    scaled = m.withColumn("importance", F.try_divide("weight", F.max("weight").over(w)))
    rank = Window.partitionBy(BOAT).orderBy(F.col("importance").desc(), F.col("feature"))
    return scaled.select(BOAT, "feature", F.coalesce("importance", F.lit(0.0)).alias("importance"),
                         F.row_number().over(rank).cast("int").alias("rank"))


def coefficient_ranking(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """20 largest and 20 smallest |coefficients| of each boat's last-fold logistic model (C = 0.1)."""
    m = final_models(features_for(spark, root), _run("logreg", reg_c=0.1)).select(
        BOAT, "feature", F.col("weight").alias("coefficient"))
    top = Window.partitionBy(BOAT).orderBy(F.abs("coefficient").desc(), F.col("feature"))
    bottom = Window.partitionBy(BOAT).orderBy(F.abs("coefficient").asc(), F.col("feature"))
    ranked = m.select("*", F.row_number().over(top).alias("_t"), F.row_number().over(bottom).alias("_b"))
    t = ranked.where(F.col("_t") <= k).select(BOAT, F.lit("top").alias("side"), F.col("_t").cast("int").alias("rank"),
                                              "feature", "coefficient")
    b = ranked.where(F.col("_b") <= k).select(BOAT, F.lit("bottom").alias("side"), F.col("_b").cast("int").alias("rank"),
                                              "feature", "coefficient")
    return t.unionByName(b)


def train_deployment_models(spark: SparkSession, root: str, w: int = W, log: str = "sensor_log") -> DataFrame:
    """Fit each boat's boosted-tree model (balanced weights) on its first w labelled feature rows."""
    f = features_for(spark, root, log=log).where(F.col("n") >= w).where(F.col("r") < w)
    return fit_windows(f, _run("gbt_balanced"))


def deploy_forecast_model(spark: SparkSession, root: str, run: RunConfig | None = None, path: str | None = None,
                          log: str = "passage_log") -> DataFrame:
    """Fit a configuration on each boat's latest training window, save the models, and check what was saved.

    f2 is that of the loaded model on its own training rows.  Boats with fewer
    rows than a window get no model.  Without `run`, boosted trees with balanced
    weights are fitted on 1080 minutes.
    """
    run = run or _run("gbt_balanced")
    w = run.train_window
    latest = features_for(spark, root, log=log).where((F.col("n") >= w) & (F.col("r") >= F.col("n") - w))
    path = path or new_folder(spark, "deployed-models")
    save_models(fit_windows(latest, run), path)
    scored = score_with_models(latest, saved_models(spark, path)).join(latest.select(BOAT, MINUTE, LABEL), [BOAT, MINUTE])
    counts = scored.groupBy(BOAT).agg(F.min(MINUTE).alias("train_from"), F.max(MINUTE).alias("train_to"), *confusion_counts(LABEL, "prediction"))
    return counts.select(BOAT, "train_from", "train_to", F.col("n").alias("n_train"), (F.col("tp") + F.col("fn")).alias("n_tacking"),
                         fbeta(F.col("tp"), F.col("fp"), F.col("fn"), 2.0).alias("f2"))


def score_unlabelled(spark: SparkSession, root: str, w: int = W, model_path: str | None = None) -> DataFrame:
    """Score every minute after each boat's training rows from features built without the label."""
    models = train_deployment_models(spark, root, w)
    target = model_path or new_folder(spark, "models")
    save_models(models, target)
    saved = saved_models(spark, target)
    unlabelled = features_for(spark, root, with_label=False)
    rows = unlabelled.join(saved.select(BOAT, "max_pos"), BOAT).where(F.col(POS) > F.col("max_pos"))
    scored = score_with_models(rows, saved)
    scores = new_folder(spark, "scores")
    scored.write.parquet(scores)
    return spark.read.schema(scored.schema).parquet(scores)


def drift(rows: DataFrame, features: list[str], w: int) -> DataFrame:
    """How far each later day's values of a feature lie from those of the boat's first w rows.

    rows has boat_id, minute, r (the row's number within the boat) and the
    features.  Result: boat_id, day, feature, n (rows of the day) and drift, the
    largest distance between the two distribution functions (0 to 1).  Boats
    without later rows have none.
    """
    later = rows.where(F.col("r") >= w).withColumn("day", F.to_date(MINUTE))
    # A group holds one day of minutes and one training window, however long the series is.
    trained = rows.where(F.col("r") < w).join(later.select(BOAT, "day").distinct(), BOAT)
    trained = trained.toDF(*trained.columns)  # columns of its own, as both sides come from the same rows

    def distances(key: tuple, old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        out = []
        for c in features:
            a, b = np.sort(old[c].to_numpy()), np.sort(new[c].to_numpy())
            x = np.concatenate([a, b])
            share = lambda values: np.searchsorted(values, x, side="right") / len(values)
            out.append((key[0], key[1], c, len(b), float(np.abs(share(a) - share(b)).max())))
        return pd.DataFrame(out, columns=[BOAT, "day", "feature", "n", "drift"])

    return trained.groupBy(BOAT, "day").cogroup(later.groupBy(BOAT, "day")).applyInPandas(distances, f"{BOAT} long, day date, feature string, n long, drift double")


def input_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of every model input, per boat and day after its training rows, to tell when a model needs retraining."""
    base = DEFAULT.base_features()
    rows = features_for(spark, root, log="passage_log").select(BOAT, MINUTE, "r", *[F.round(c, 6).alias(c) for c in base])
    return drift(rows, base, W)


#: Leading bits of a row's random number that choose its group; a group is sorted by one task.
SHUFFLE_BITS = 16


def shuffled(rows: DataFrame, keys: list[str], seed: int = 0, out: str = "shuffled_pos") -> DataFrame:
    """Add each row's place, from 0, in a random order that depends on the seed and the keys only.

    The keys must tell rows apart.  Neither the order of the input nor its partitions matter.
    """
    drawn = rows.withColumn("_draw", F.xxhash64(F.lit(seed), *keys))
    return position(drawn.withColumn("_group", F.shiftright("_draw", 64 - SHUFFLE_BITS)), [], ["_draw", *keys], "_group", out).drop("_draw", "_group")


def shuffle_training_rows(spark: SparkSession, root: str, seed: int = 0, path: str | None = None) -> DataFrame:
    """The feature rows of all boats in one random order, written to files that follow it."""
    order = "shuffled_pos"
    mixed = shuffled(features_for(spark, root, log="passage_log"), [BOAT, MINUTE], seed, order)
    path = path or new_folder(spark, "shuffled-rows")
    mixed.repartitionByRange(order).sortWithinPartitions(order).write.mode("overwrite").parquet(path)
    return spark.read.schema(mixed.schema).parquet(path).select(BOAT, MINUTE, POS, LABEL, order)


# ---------------------------------------------------------------- experiment grid


def _roles(spark: SparkSession, root: str) -> dict[str, list[tuple[str, str]]]:
    """Feature sets from the feature_roles table (a fixed list of a few dozen rows)."""
    out: dict[str, list[tuple[str, str]]] = {}
    for r in tables.feature_roles(spark, root).dropDuplicates(["feature_set", "column_name"]).collect():
        out.setdefault(r["feature_set"], []).append((r["column_name"], r["role"]))
    return out


def grid_runs(spark: SparkSession, root: str, where: str | None = None) -> tuple[list[dict], dict]:
    """Run rows of run_grid (optionally filtered) and the feature spec of each feature set."""
    g = tables.run_grid(spark, root)
    if where:
        g = g.where(where)
    runs = [r.asDict() for r in g.orderBy("run_id").collect()]
    roles = _roles(spark, root)
    specs = {fs: spec_from_roles(roles[fs]) for fs in {r["feature_set"] for r in runs} if fs in roles}
    return runs, specs


RUN_COLUMNS = ["run_id", "model", "n_lags", "train_window", "valid_window", "feature_set"]


def _table_key(run: dict) -> tuple:
    """What tells the feature table of one run from those of others."""
    return run["feature_set"], run["n_lags"], run["horizon"], run["bucket_seconds"]


def grid_features(spark: SparkSession, root: str, runs: list[dict], specs: dict[str, FeatureSpec]) -> dict[tuple, DataFrame]:
    """The feature tables that the runs need, one per (feature set, lags, horizon, bucket).

    They hold only boats with more buckets than the shortest training window; others have no forecasts.
    """
    least = min((r["train_window"] for r in runs), default=0)
    by_width = {}
    for width in {r["bucket_seconds"] for r in runs}:
        # One bucket table per width with every column any feature set uses, built once.
        buckets = cut_lineage(build_minute_table(filled_readings(tables.sensor_log(spark, root)), width_seconds=width,
                                                 numeric=NUMERIC + EXTRA_MINUTE, categorical=CATEGORICAL))
        long = buckets.where(F.col(POS) == least).select(F.col(BOAT).alias("_long"))
        by_width[width] = buckets.join(long, F.col(BOAT).eqNullSafe(F.col("_long")), "left_semi")
    return {key: cut_lineage(feature_table(by_width[key[3]], specs[key[0]], key[1], True, key[2])) for key in sorted({_table_key(r) for r in runs})}


def run_experiments(spark: SparkSession, root: str, where: str | None = None, out_dir: str | None = None,
                    features: dict[tuple, DataFrame] | None = None) -> DataFrame:
    """Run the selected run_grid rows as rolling backtests and return one metrics row per run.

    All runs are fitted in one job, grouped by (run, boat, chunk), over the
    given feature tables or new ones (see grid_features).  Forecasts
    and metrics are written partitioned by run_id, so a rerun into the same
    folder replaces its runs.
    """
    runs, specs = grid_runs(spark, root, where)
    grid = tables.run_grid(spark, root)
    if where:
        grid = grid.where(where)
    params = grid.select(*RUN_COLUMNS)
    if not runs:
        return _runs_table(params, None)
    features = features or grid_features(spark, root, runs, specs)
    parts = []
    for r in runs:
        spec = specs[r["feature_set"]]
        cfg = RunConfig(int(r["run_id"]), r["model"], tuple(spec.feature_names(r["n_lags"])), int(r["train_window"]),
                        int(r["valid_window"]), reg_c=r["reg_c"], pos_weight=r["pos_weight"])
        parts.append((cfg, features[_table_key(r)]))
    folder = out_dir or new_folder(spark, "experiments")
    return stored_forecasts(_runs_table(params, stored_forecasts(run_backtests(parts), f"{folder}/forecasts")), f"{folder}/runs")


def _runs_table(params: DataFrame, forecasts: DataFrame | None) -> DataFrame:
    zero = F.lit(0).cast("long")
    if forecasts is None:
        counts = params.select("run_id", *[zero.alias(c) for c in ("n", "tn", "fp", "fn", "tp")])
    else:
        agg = forecasts.groupBy("run_id").agg(*confusion_counts(LABEL, "prediction"))
        counts = params.select("run_id").join(agg, "run_id", "left").select(
            "run_id", *[F.coalesce(F.col(c), zero).alias(c) for c in ("n", "tn", "fp", "fn", "tp")])
    return params.join(counts, "run_id").select(*RUN_COLUMNS, "n", "tn", "fp", "fn", "tp", *classification_metrics())


def experiment_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every run_grid configuration as a rolling backtest, one metrics row per run."""
    return run_experiments(spark, root)


def lag_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression with C = 0.1 on the default features across lag counts."""
    return run_experiments(spark, root, "model = 'logreg' AND reg_c = 0.1 AND feature_set = 'default'")


def feature_ablation(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression, C = 0.1, 3 lags, v = 1, across feature sets."""
    return run_experiments(spark, root, "model = 'logreg' AND reg_c = 0.1 AND n_lags = 3 AND valid_window = 1")


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The three models on the same folds: default features, 3 lags, W = 1080, v = 20."""
    return run_experiments(spark, root,
                           "n_lags = 3 AND valid_window = 20 AND feature_set = 'default' AND train_window = 1080")


def retrain_interval_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Balanced boosted trees with 3 lags and W = 1080 across retraining intervals."""
    return run_experiments(spark, root, "model = 'gbt_balanced' AND n_lags = 3 AND train_window = 1080")


def model_selection(spark: SparkSession, root: str) -> DataFrame:
    """Best run per boat by F2 over the experiment forecasts, retrained on the boat's latest window and saved.

    Output: boat_id, run_id, model, n_lags, valid_window, feature_set, f2, n_features, trained_to_pos.
    """
    runs, specs = grid_runs(spark, root)
    folder = new_folder(spark, "selection")
    features = grid_features(spark, root, runs, specs)
    run_experiments(spark, root, out_dir=folder, features=features)
    fc = spark.read.schema(FORECAST_SCHEMA).parquet(f"{folder}/forecasts")
    per_boat = fc.groupBy("run_id", BOAT).agg(*confusion_counts(LABEL, "prediction")).select(
        "run_id", BOAT, fbeta(F.col("tp"), F.col("fp"), F.col("fn"), 2.0).alias("f2"))
    best = per_boat.withColumn("_k", F.row_number().over(
        Window.partitionBy(BOAT).orderBy(F.col("f2").desc(), F.col("run_id")))).where("_k = 1").drop("_k")
    chosen = {int(r["run_id"]) for r in best.select("run_id").distinct().collect()}
    by_id = {int(r["run_id"]): r for r in runs}
    deployed = []
    for rid in sorted(chosen):
        r = by_id[rid]
        spec = specs[r["feature_set"]]
        cfg = RunConfig(rid, r["model"], tuple(spec.feature_names(r["n_lags"])), int(r["train_window"]),
                        int(r["valid_window"]), reg_c=r["reg_c"], pos_weight=r["pos_weight"])
        f = features[_table_key(r)]
        boats = best.where(F.col("run_id") == rid).select(BOAT)
        latest = f.join(boats, BOAT).where(F.col("r") >= F.col("n") - cfg.train_window)
        save_models(fit_windows(latest, cfg), f"{folder}/models")
        deployed.append(boats.select(F.lit(rid).cast("long").alias("run_id"), BOAT, F.lit(len(cfg.features)).cast("long").alias("n_features")))
    grid = tables.run_grid(spark, root).select("run_id", "model", "n_lags", "valid_window", "feature_set")
    out = best.join(grid, "run_id")
    if deployed:
        d = deployed[0]
        for x in deployed[1:]:
            d = d.unionByName(x)
        saved = saved_models(spark, f"{folder}/models").select(BOAT, F.col("max_pos").alias("trained_to_pos"))
        out = out.join(d, ["run_id", BOAT], "left").join(saved, BOAT, "left")
    else:
        out = out.withColumn("n_features", F.lit(None).cast("long")).withColumn("trained_to_pos", F.lit(None).cast("long"))
    return out.select(BOAT, "run_id", "model", "n_lags", "valid_window", "feature_set", "f2", "n_features",
                      "trained_to_pos")
