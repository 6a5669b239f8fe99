"""Jobs over the per-boat minute table: resampling, encodings, lags, episodes, profiles.

The minute table is one row per boat and minute of forward-filled readings,
with pos = the minute's 0-based rank within the boat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import (
    circular_mean,
    classification_metrics,
    confusion_counts,
    cos_deg,
    cos_raw,
    sin_deg,
    sin_raw,
    trunc_minute,
)
from ..operators.clean import filled_readings
from ..operators.correlation import pair_correlations
from ..operators.episodes import context_rows, episodes
from ..operators.features import label_ahead, lag_columns
from ..operators.ordered import POS_BLOCK, TIME_BLOCK_SECONDS, forward_fill, previous_row
from ..operators.quantiles import quantiles
from ..operators.resample import minute_table as build_minute_table
from ..operators.resample import minute_table_by_parts
from ..schema import BOAT, CATEGORICAL, LABEL, MINUTE, NUMERIC, POS, PRINCIPAL, TIME, TRIG
from ..functions.columns import seconds_since_epoch
from ..session import cut_lineage, new_folder
from ..sources import tables


def minute_table(spark: SparkSession, root: str, log: str = "sensor_log") -> DataFrame:
    """Per boat and minute: means of the 21 numerics, modes of mode_pilote and tacking, first time, count, pos."""
    return build_minute_table(filled_readings(tables.read_table(spark, root, log)))


def stored_minute_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the minute table partitioned by boat, and read it from there.

    Writing again into the same path replaces the boats that the log holds.
    """
    minutes = minute_table(spark, root)
    path = path or new_folder(spark, "minute-table")
    write_minute_table(minutes, path)
    return spark.read.schema(minutes.schema).parquet(path).select(*minutes.columns)


def shared_minute_table(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The minute table materialised once in the shared checkpoint folder.

    Jobs that read the minute table several times (episodes, their context,
    joins back to the table) would otherwise rerun the whole readings pipeline
    for every reference; the minute table is a small fraction of the log, so
    writing it once is cheaper and also survives the loss of an executor.
    """
    m = minute_table(spark, root)
    if columns:
        m = m.select(*columns)
    return cut_lineage(m)


def write_minute_table(minutes: DataFrame, path: str) -> None:
    """Write the minute table as parquet partitioned by boat, one file for each POS_BLOCK minutes of a boat."""
    (minutes.repartition(BOAT, F.floor(F.col(POS) / POS_BLOCK)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BOAT).parquet(path))


def minute_table_day_parts(spark: SparkSession, root: str) -> DataFrame:
    """Minute grouping by (day of month, hour, minute) only: equal minutes of different months merge."""
    return minute_table_by_parts(filled_readings(tables.sensor_log(spark, root)))


def trig_encode(spark: SparkSession, root: str) -> DataFrame:
    """Sine and cosine of the five direction columns: value as radians, and value as degrees."""
    m = minute_table(spark, root)
    raw = [f(c).alias(f"{c}_{n}") for c in TRIG for f, n in ((sin_raw, "sin"), (cos_raw, "cos"))]
    deg = [f(c).alias(f"{c}_{n}_deg") for c in TRIG for f, n in ((sin_deg, "sin"), (cos_deg, "cos"))]
    return m.select(BOAT, MINUTE, *raw, *deg)


def circular_minute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Per boat-minute mean direction of each angle column on the circle."""
    df = filled_readings(tables.sensor_log(spark, root)).where(F.col(TIME).isNotNull())
    return df.groupBy(BOAT, trunc_minute(TIME).alias(MINUTE)).agg(
        *[circular_mean(c, signed=False).alias(c) for c in TRIG],
        *[circular_mean(c, signed=True).alias(c) for c in PRINCIPAL],
    )


def label_diff(spark: SparkSession, root: str) -> DataFrame:
    """tacking minus the tacking of the previous minute row of the boat (+1 start, -1 end)."""
    m = minute_table(spark, root).select(BOAT, MINUTE, POS, LABEL)
    lagged = lag_columns(m, [LABEL], 1)
    return lagged.select(BOAT, MINUTE, POS, LABEL, (F.col(LABEL) - F.col(f"{LABEL}_lag_1")).alias("diff"))


def label_horizon(spark: SparkSession, root: str, h: int = 1) -> DataFrame:
    """Pair each boat-minute with the label h rows ahead by position."""
    m = minute_table(spark, root).select(BOAT, MINUTE, POS, LABEL)
    return label_ahead(m, h).select(BOAT, MINUTE, POS, "tacking_ahead")


def lag_features(spark: SparkSession, root: str, cols: tuple[str, ...] = ("tws", "twa", "sos"), n: int = 10) -> DataFrame:
    """Positional lags 1..n of chosen sensors per boat; the label is never lagged, no row dropped."""
    m = minute_table(spark, root).select(BOAT, MINUTE, POS, *cols, LABEL)
    out = lag_columns(m, cols, n)
    return out.select(BOAT, MINUTE, POS, *cols, LABEL, *[f"{c}_lag_{k}" for c in cols for k in range(1, n + 1)])


def score_forecasts(df: DataFrame, by: list[str], label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Confusion counts and metrics per group `by` plus an overall row (group columns null)."""
    counts = df.groupBy(*by).agg(*confusion_counts(label, prediction))
    overall = counts.agg(*[F.sum(c).cast("long").alias(c) for c in ("n", "tn", "fp", "fn", "tp")])
    for b in by:
        overall = overall.withColumn(b, F.lit(None).cast(df.schema[b].dataType))
    both = counts.unionByName(overall)
    return both.select(*by, "n", "tn", "fp", "fn", "tp", *classification_metrics())


def tack_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of tacking minutes per boat with start, end, duration and open flags."""
    return episodes(shared_minute_table(spark, root, [BOAT, POS, MINUTE, LABEL]))


def episode_context(spark: SparkSession, root: str) -> DataFrame:
    """Minute rows within twice an episode's duration before and after it."""
    m = shared_minute_table(spark, root, [BOAT, POS, MINUTE, LABEL, "sos", "twa"])
    ctx = context_rows(m, episodes(m))
    return ctx.select(BOAT, "episode_id", POS, "rel_pos", MINUTE, LABEL, "sos", "twa")


def overlay_rescale(spark: SparkSession, root: str, cols: tuple[str, ...] = ("sos", "twa", "tws")) -> DataFrame:
    """Label rescaled onto each sensor's range within each episode's context, for overlay plots."""
    m = shared_minute_table(spark, root, [BOAT, POS, MINUTE, LABEL, *cols])
    ctx = context_rows(m, episodes(m))
    bounds = ctx.groupBy(BOAT, "episode_id").agg(
        *[F.min(c).alias(f"{c}__lo") for c in cols], *[F.max(c).alias(f"{c}__hi") for c in cols]
    )
    j = ctx.join(bounds, [BOAT, "episode_id"])
    return j.select(
        BOAT, "episode_id", POS,
        *[((F.col(f"{c}__hi") - F.col(f"{c}__lo")) * F.col(LABEL) + F.col(f"{c}__lo")).alias(f"tacking_scaled_{c}")
          for c in cols],
    )


def tack_speed_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean sos before each tack, minimum during it, mean after, and the loss before - minimum."""
    m = shared_minute_table(spark, root, [BOAT, POS, MINUTE, LABEL, "sos"])
    return speed_loss(m, episodes(m))


def speed_loss(m: DataFrame, tacks: DataFrame) -> DataFrame:
    """The same for given minute rows and their episodes."""
    ctx = context_rows(m, tacks)
    before = F.col(POS) < F.col("start_pos")
    during = (F.col(POS) >= F.col("start_pos")) & (F.col(POS) < F.col("end_pos"))
    after = F.col(POS) >= F.col("end_pos")
    g = ctx.groupBy(BOAT, "episode_id").agg(
        F.avg(F.when(before, F.col("sos"))).alias("sos_before"),
        F.min(F.when(during, F.col("sos"))).alias("sos_min"),
        F.avg(F.when(after, F.col("sos"))).alias("sos_after"),
    )
    return g.withColumn("loss", F.col("sos_before") - F.col("sos_min"))


def tack_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per boat and day: sailing minutes, tacks started, tacking minutes and tacks per sailing hour."""
    m = shared_minute_table(spark, root, [BOAT, POS, MINUTE, LABEL])
    days = m.groupBy(BOAT, F.to_date(MINUTE).alias("day")).agg(
        F.count(F.lit(1)).alias("sailing_minutes"), F.count_if(F.col(LABEL) == 1).alias("tacking_minutes")
    )
    tacks = episodes(m).groupBy(BOAT, F.to_date("start_minute").alias("day")).agg(F.count(F.lit(1)).alias("tacks"))
    names = tables.boats(spark, root).select(BOAT, F.trim("boat_name").alias("boat_name"))
    j = days.join(tacks, [BOAT, "day"], "left").join(names, BOAT, "left")
    t = F.coalesce(F.col("tacks"), F.lit(0)).cast("long")
    return j.select(
        BOAT, "day", "boat_name", "sailing_minutes", t.alias("tacks"), "tacking_minutes",
        (60.0 * t / F.col("sailing_minutes")).alias("tacks_per_hour"),
    )


def alert_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Per tacking episode: minutes of unbroken alerting right before it, and whether any alert fell inside it.

    Alerted minutes of a boat form chains of consecutive minutes; each chain's
    first minute is found by a previous-row step and a forward fill (block-wise
    in time), then looked up at the minute before each episode by an equi-join.
    Whether an alert falls inside an episode is an as-of lookup: episodes and
    alerted minutes are merged in time order and each alert takes the latest
    episode started at or before it.
    """
    from .alerts import deduplicated_alerts

    m = shared_minute_table(spark, root, [BOAT, POS, MINUTE, LABEL])
    eps = episodes(m)
    alerted = deduplicated_alerts(spark, root).where(F.col("alert") == 1).select(
        BOAT, F.col("minute_ts").alias(MINUTE)
    ).distinct()
    tb = F.floor(seconds_since_epoch(MINUTE) / TIME_BLOCK_SECONDS).cast("long")
    a = alerted.withColumn("_tb", tb)
    prev = previous_row(a, [BOAT], [MINUTE], "_tb", [MINUTE])
    starts = prev.withColumn(
        "_chain",
        F.when(
            ~F.col("has_prev") | (F.timestamp_diff("MINUTE", F.col("prev_" + MINUTE), F.col(MINUTE)) != 1),
            F.col(MINUTE),
        ),
    ).select(BOAT, MINUTE, "_tb", "_chain")
    chains = forward_fill(starts, [BOAT], [MINUTE], "_tb", ["_chain"])
    before = eps.select(BOAT, "episode_id", "start_minute", "end_minute",
                        F.timestamp_add("MINUTE", F.lit(-1), F.col("start_minute")).alias(MINUTE))
    warned = before.join(chains.select(BOAT, MINUTE, "_chain"), [BOAT, MINUTE], "left").select(
        BOAT, "episode_id", "start_minute", "end_minute",
        F.coalesce(F.timestamp_diff("MINUTE", F.col("_chain"), F.col("start_minute")), F.lit(0)).cast("long")
        .alias("warned_minutes"),
    )
    # As-of: episode starts and alerted minutes in one time-ordered stream per boat.
    marks = eps.select(
        BOAT, F.col("start_minute").alias(MINUTE), F.lit(0).alias("_kind"),
        F.col("episode_id").alias("_ep"), F.col("end_minute").alias("_end"),
    ).unionByName(alerted.select(
        BOAT, MINUTE, F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_ep"),
        F.lit(None).cast("timestamp_ntz").alias("_end"),
    )).withColumn("_tb", tb)
    asof = forward_fill(marks, [BOAT], [MINUTE, "_kind"], "_tb", ["_ep", "_end"])
    hits = asof.where((F.col("_kind") == 1) & F.col("_ep").isNotNull() & (F.col(MINUTE) <= F.col("_end"))).select(
        BOAT, F.col("_ep").alias("episode_id")
    ).distinct().withColumn("alerted_during", F.lit(True))
    return warned.join(hits, [BOAT, "episode_id"], "left").select(
        BOAT, "episode_id", "start_minute", "warned_minutes",
        F.coalesce(F.col("alerted_during"), F.lit(False)).alias("alerted_during"),
    )


# ---------------------------------------------------------------- profiles

PROFILE_COLUMNS = NUMERIC + CATEGORICAL


def profile(minutes: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """count, mean, sample deviation, minimum, exact quartiles and maximum of each column, by keys; nulls don't count."""
    values = minutes.select(*keys, F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])))
    v = "value"
    found = quantiles(values, [*keys, "column_name"], v, [0.25, 0.5, 0.75], [
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max")])
    return found.select(*keys, "column_name", "count", "mean", "std", "min",
                        *[F.get("quantiles", F.lit(i)).alias(q) for i, q in enumerate(["q25", "q50", "q75"])], "max")


def label_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of each boat's minute label."""
    return profile(shared_minute_table(spark, root, [BOAT, LABEL]), [BOAT], [LABEL])


def describe_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every minute-table sensor per boat, plus fleet rows with boat_id null."""
    m = shared_minute_table(spark, root, [BOAT, *PROFILE_COLUMNS])
    fleet = profile(m, [], PROFILE_COLUMNS).select(F.lit(None).cast("long").alias(BOAT), "*")
    return profile(m, [BOAT], PROFILE_COLUMNS).unionByName(fleet)


def mean_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each numeric sensor over tacking and non-tacking minutes, fleet-wide."""
    m = minute_table(spark, root)
    return m.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in NUMERIC])


def sensor_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram per boat and numeric sensor between observed min and max, last bin closed."""
    m = minute_table(spark, root)
    long = m.select(
        BOAT, F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in NUMERIC])).alias("x")
    ).select(BOAT, "x.column_name", "x.v").where(F.col("v").isNotNull())
    rng = long.groupBy(BOAT, "column_name").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / w).cast("int") + 1, F.lit(bins))
    )
    counts = long.join(rng, [BOAT, "column_name"]).groupBy(BOAT, "column_name", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = rng.select(BOAT, "column_name", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [BOAT, "column_name", "bin"], "left").select(
        BOAT, "column_name", "bin",
        (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * w).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


CORR_COLUMNS = NUMERIC + CATEGORICAL


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Lower triangle (diagonal included) of pairwise-complete Pearson correlations, fleet-wide."""
    m = shared_minute_table(spark, root, CORR_COLUMNS)
    return pair_correlations(m, CORR_COLUMNS).withColumn("abs_corr", F.abs("corr"))


def label_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each sensor with the label, ranked from most positive to most negative."""
    m = shared_minute_table(spark, root, CORR_COLUMNS)
    pairs = pair_correlations(m, CORR_COLUMNS).where((F.col("var_x") == LABEL) & (F.col("var_y") != LABEL))
    w = Window.orderBy(F.col("corr").desc_nulls_last(), F.col("column_name"))
    return pairs.select(F.col("var_y").alias("column_name"), "corr").withColumn("rank", F.row_number().over(w))


def label_overlay_series(spark: SparkSession, root: str) -> DataFrame:
    """The label rescaled to each sensor's whole range in the boat's series, one row per minute and sensor."""
    sensors = [*NUMERIC, "mode_pilote"]
    m = shared_minute_table(spark, root, [BOAT, MINUTE, LABEL, *sensors])
    bounds = m.groupBy(BOAT).agg(*[F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias(f"{c}_range") for c in sensors])
    each = [F.struct(F.lit(c).alias("sensor"), F.col(c).alias("value"),
                     ((F.col(f"{c}_range.hi") - F.col(f"{c}_range.lo")) * F.col(LABEL) + F.col(f"{c}_range.lo")).alias("label_scaled")) for c in sensors]
    return m.join(bounds, BOAT).select(BOAT, MINUTE, F.inline(F.array(*each)))


# Reference SQL (DuckDB dialect) stating what the minute-table jobs return.

_FILLED = [TIME, *NUMERIC, *CATEGORICAL]

MINUTE_TABLE_SQL = f"""
WITH readings AS (
  SELECT DISTINCT boat_id, seq, date_time, {", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in NUMERIC + CATEGORICAL)}
  FROM sensor_log),
filled AS (
  SELECT boat_id, {", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in _FILLED)}
  FROM readings WINDOW w AS (PARTITION BY boat_id ORDER BY seq ROWS UNBOUNDED PRECEDING)),
by_minute AS (
  SELECT boat_id, date_trunc('minute', date_time) AS minute, min(date_time) AS first_ts, count(*) AS n_readings,
         {", ".join(f"avg({c}) AS {c}" for c in NUMERIC)}, {", ".join(f"histogram({c}) AS {c}_counts" for c in CATEGORICAL)}
  FROM filled WHERE date_time IS NOT NULL GROUP BY 1, 2)
SELECT boat_id, minute, row_number() OVER (PARTITION BY boat_id ORDER BY minute) - 1 AS pos, first_ts, n_readings, {", ".join(NUMERIC)},
       {", ".join(f"map_keys({c}_counts)[list_position(map_values({c}_counts), list_max(map_values({c}_counts)))] AS {c}" for c in CATEGORICAL)}
FROM by_minute
"""

LABEL_OVERLAY_SERIES_SQL = f"""
WITH m AS ({MINUTE_TABLE_SQL}),
long AS ({" UNION ALL ".join(f"SELECT boat_id, minute, tacking, '{c}' AS sensor, {c} AS value FROM m" for c in [*NUMERIC, "mode_pilote"])})
SELECT boat_id, minute, sensor, value,
       (max(value) OVER w - min(value) OVER w) * tacking + min(value) OVER w AS label_scaled
FROM long WINDOW w AS (PARTITION BY boat_id, sensor)
"""

CORRELATION_MATRIX_SQL = f"""
WITH m AS ({MINUTE_TABLE_SQL})
{" UNION ALL ".join(
    f"SELECT '{x}' AS var_x, '{y}' AS var_y, count(*) AS n, CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END AS corr, abs(corr) AS abs_corr "
    f"FROM m WHERE {x} IS NOT NULL AND {y} IS NOT NULL" for i, x in enumerate(CORR_COLUMNS) for y in CORR_COLUMNS[: i + 1])}
"""

DESCRIBE_SENSORS_SQL = f"""
WITH m AS ({MINUTE_TABLE_SQL}),
long AS ({" UNION ALL ".join(f"SELECT boat_id, '{c}' AS column_name, {c} AS v FROM m" for c in PROFILE_COLUMNS)})
SELECT boat_id, column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY GROUPING SETS ((boat_id, column_name), (column_name))
"""

TACK_EPISODES_SQL = f"""
WITH m AS ({MINUTE_TABLE_SQL}),
s AS (SELECT *, pos - row_number() OVER (PARTITION BY boat_id ORDER BY pos) AS run FROM m WHERE tacking = 1),
e AS (SELECT boat_id, min(pos) AS start_pos, max(pos) + 1 AS end_pos, min(minute) AS start_minute, max(minute) AS end_minute FROM s GROUP BY boat_id, run),
n AS (SELECT boat_id, count(*) AS n FROM m GROUP BY boat_id)
SELECT boat_id, row_number() OVER (PARTITION BY boat_id ORDER BY start_pos) AS episode_id, start_pos, end_pos, end_pos - start_pos AS duration,
       start_minute, end_minute, start_pos = 0 AS open_start, end_pos = n AS open_end
FROM e JOIN n USING (boat_id)
"""

_CONTEXT_SQL = f"""
WITH m AS ({MINUTE_TABLE_SQL}), e AS ({TACK_EPISODES_SQL}),
c AS (SELECT m.*, episode_id, start_pos, end_pos FROM e JOIN m ON m.boat_id = e.boat_id AND pos >= start_pos - 2 * duration AND pos < end_pos + 2 * duration)
"""

EPISODE_CONTEXT_SQL = f"{_CONTEXT_SQL} SELECT boat_id, episode_id, pos, pos - start_pos AS rel_pos, minute, tacking, sos, twa FROM c"

OVERLAY_RESCALE_SQL = f"""{_CONTEXT_SQL}
SELECT boat_id, episode_id, pos, {", ".join(f"(max({c}) OVER w - min({c}) OVER w) * tacking + min({c}) OVER w AS tacking_scaled_{c}" for c in ("sos", "twa", "tws"))}
FROM c WINDOW w AS (PARTITION BY boat_id, episode_id)
"""

TACK_SPEED_LOSS_SQL = f"""{_CONTEXT_SQL}
SELECT boat_id, episode_id, avg(sos) FILTER (WHERE pos < start_pos) AS sos_before, min(sos) FILTER (WHERE pos >= start_pos AND pos < end_pos) AS sos_min,
       avg(sos) FILTER (WHERE pos >= end_pos) AS sos_after, sos_before - sos_min AS loss
FROM c GROUP BY boat_id, episode_id
"""
