"""Jobs over individual readings: data quality, cleaning checks, per-reading derived values.

Each job takes (spark, root) where root is the folder holding the tables, and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import (
    angle_out_of_range,
    any_true,
    micros_between,
    parse_range,
    principal_angle,
    seconds_since_epoch,
    trunc_minute,
    epoch,
)
from ..operators.clean import BLOCK, clean_readings, fill_readings
from ..operators.ordered import (
    TIME_BLOCK_SECONDS,
    forward_fill,
    position,
    previous_row,
    trailing_time_mean,
)
from ..schema import (
    BOAT,
    DROPOUT_SENSORS,
    NUMERIC,
    PRINCIPAL,
    READING_COLUMNS,
    SENSORS,
    SEQ,
    TIME,
    TRIG,
)
from ..sources import tables


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_readings(tables.sensor_log(spark, root))


def utc_date(ts) -> F.Column:
    """Calendar date in UTC of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def _time_block(c: str = TIME) -> F.Column:
    return F.floor(seconds_since_epoch(c) / TIME_BLOCK_SECONDS).cast("long")


def forward_fill_readings(spark: SparkSession, root: str) -> DataFrame:
    """Clean readings with every null filled from the boat's last earlier value in seq order."""
    return fill_readings(_clean(spark, root)).select(*READING_COLUMNS)


def position_index(spark: SparkSession, root: str) -> DataFrame:
    """pos = 0-based rank of each clean reading in its boat's seq order; n_boat = readings of the boat."""
    out = position(_clean(spark, root).select(BOAT, SEQ, BLOCK), [BOAT], [SEQ], BLOCK, "pos", total="n_boat")
    return out.select(BOAT, SEQ, "pos", "n_boat")


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nulls and NaN codes per column, per boat and overall (boat_id null), over rows as delivered."""
    raw = tables.sensor_log(spark, root)
    doubles = set(SENSORS)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in READING_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        nan = F.count_if(F.isnan(c)) if c in doubles else F.lit(0).cast("long")
        aggs.append(nan.alias(f"{c}__nan"))
    per_boat = raw.groupBy(BOAT).agg(*aggs)
    overall = per_boat.agg(*[F.sum(c).cast("long").alias(c) for c in per_boat.columns if c != BOAT]).select(
        F.lit(None).cast("long").alias(BOAT), "*"
    )
    wide = per_boat.unionByName(overall)
    long = wide.select(
        BOAT,
        "n_rows",
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("n_null"), F.col(f"{c}__nan").alias("n_nan"))
                for c in READING_COLUMNS
            ])
        ).alias("x"),
    )
    return long.select(BOAT, "x.column_name", "n_rows", "x.n_null", "x.n_nan")


def quality_report_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per boat and UTC receipt day: rows, repeats, null times/labels, NaN codes, bad angles."""
    raw = tables.sensor_log(spark, root)
    flags = raw.select(
        BOAT,
        SEQ,
        utc_date(F.col("received_at")).alias("day"),
        F.col(TIME).isNull().cast("long").alias("t"),
        F.col("tacking").isNull().cast("long").alias("l"),
        any_true([F.isnan(c) for c in SENSORS]).cast("long").alias("nan"),
        angle_out_of_range(TRIG, PRINCIPAL).cast("long").alias("ang"),
    )
    # Copies of one record are identical, so first count copies per record,
    # then sum per boat-day: exact and free of a count(distinct).
    per_record = flags.groupBy(BOAT, "day", SEQ).agg(
        F.count(F.lit(1)).alias("c"), F.sum("t").alias("t"), F.sum("l").alias("l"),
        F.sum("nan").alias("nan"), F.sum("ang").alias("ang"),
    )
    return per_record.groupBy(BOAT, "day").agg(
        F.sum("c").alias("n_rows"),
        (F.sum("c") - F.count(F.lit(1))).alias("n_repeats"),
        F.sum("t").alias("n_null_time"),
        F.sum("l").alias("n_null_label"),
        F.sum("nan").alias("n_nan"),
        F.sum("ang").alias("n_bad_angle"),
    )


def sensor_dropouts(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of consecutive readings (seq order) where a sensor stays null.

    A null reading belongs to the run opened after the boat's last non-null
    reading of that column; forward-filling 'seq where non-null' therefore
    labels every run in one pass, and a groupBy measures it.
    """
    df = _clean(spark, root)
    keyed = df.select(
        BOAT, SEQ, BLOCK,
        *[F.col(c).isNull().alias(f"{c}__isnull") for c in DROPOUT_SENSORS],
        *[F.when(F.col(c).isNotNull(), F.col(SEQ)).alias(f"{c}__k") for c in DROPOUT_SENSORS],
    )
    filled = forward_fill(keyed, [BOAT], [SEQ], BLOCK, [f"{c}__k" for c in DROPOUT_SENSORS])
    runs = filled.select(
        BOAT, SEQ,
        F.explode(F.array(*[
            F.when(F.col(f"{c}__isnull"), F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__k").alias("k")))
            for c in DROPOUT_SENSORS
        ])).alias("x"),
    ).where(F.col("x").isNotNull())
    return runs.groupBy(BOAT, "x.column_name", "x.k").agg(
        F.min(SEQ).alias("first_seq"), F.max(SEQ).alias("last_seq"), F.count(F.lit(1)).alias("n")
    ).select(BOAT, "column_name", "first_seq", "last_seq", "n", F.col("k").isNull().alias("leading"))


def reading_gaps(spark: SparkSession, root: str, threshold_seconds: int = 60) -> DataFrame:
    """Consecutive readings (by time, then seq) more than threshold seconds apart."""
    df = _clean(spark, root).where(F.col(TIME).isNotNull()).select(BOAT, SEQ, TIME).withColumn("_tb", _time_block())
    prev = previous_row(df.repartition(BOAT, "_tb"), [BOAT], [TIME, SEQ], "_tb", [TIME])
    d = micros_between(F.col("prev_" + TIME), F.col(TIME))
    return prev.where(F.col("has_prev") & (d > threshold_seconds * 1_000_000)).select(
        BOAT,
        F.col("prev_" + TIME).alias("gap_start"),
        F.col(TIME).alias("gap_end"),
        F.floor(d / 1_000_000).cast("long").alias("gap_seconds"),
    )


def clock_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose time is earlier than that of the previous timed reading in seq order."""
    df = _clean(spark, root).where(F.col(TIME).isNotNull()).select(BOAT, SEQ, TIME, BLOCK)
    prev = previous_row(df, [BOAT], [SEQ], BLOCK, [SEQ, TIME])
    back = micros_between(F.col(TIME), F.col("prev_" + TIME))
    return prev.where(F.col("has_prev") & (back > 0)).select(
        BOAT, SEQ, F.col("prev_seq"), F.col("prev_" + TIME).alias("prev_time"), TIME,
        (back / 1e6).alias("back_seconds"),
    )


def upload_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per logger file: readings, time span, first receipt and hours from last reading to receipt."""
    df = _clean(spark, root)
    g = df.groupBy(BOAT, "source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
        F.min("received_at").alias("first_received"),
    )
    last_us = F.timestamp_diff("MICROSECOND", epoch(), F.col("last_time"))
    delay = (F.unix_micros("first_received") - last_us) / 3.6e9
    return g.withColumn("delay_hours", F.when(F.col("last_time").isNotNull(), delay))


def range_validation(spark: SparkSession, root: str) -> DataFrame:
    """Count readings below / above the ranges the sensor dictionary declares, per boat and column."""
    lo, hi = parse_range("value_range")
    ranges = (
        tables.sensor_dictionary(spark, root)
        .where(F.col("column_name").isin(SENSORS))
        .select("column_name", lo.alias("lo"), hi.alias("hi"))
        .where(F.col("lo").isNotNull() & F.col("hi").isNotNull())
    )
    # The dictionary is a fixed list of logger codes (one row per code), so its
    # ranges are read once on the driver to build one aggregate per column.
    bounds = [(r["column_name"], r["lo"], r["hi"]) for r in ranges.collect()]
    df = _clean(spark, root)
    if not bounds:
        return spark.createDataFrame([], "boat_id bigint, column_name string, range_lo double, range_hi double, "
                                         "n_checked bigint, n_below bigint, n_above bigint")
    aggs = []
    for c, a, b in bounds:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.count_if(F.col(c) < a).alias(f"{c}__below"),
            F.count_if(F.col(c) > b).alias(f"{c}__above"),
        ]
    wide = df.groupBy(BOAT).agg(*aggs)
    return wide.select(
        BOAT,
        F.explode(F.array(*[
            F.struct(
                F.lit(c).alias("column_name"), F.lit(a).alias("range_lo"), F.lit(b).alias("range_hi"),
                F.col(f"{c}__n").alias("n_checked"), F.col(f"{c}__below").alias("n_below"),
                F.col(f"{c}__above").alias("n_above"),
            )
            for c, a, b in bounds
        ])).alias("x"),
    ).select(BOAT, "x.*")


def duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Re-delivered records (same boat and seq, delivered again) and logger stutters
    (a record equal in time and all sensors to the boat's previous record)."""
    raw = tables.sensor_log(spark, root)
    redelivery = (
        raw.groupBy(BOAT, SEQ).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
        .select(BOAT, SEQ, F.lit("redelivery").alias("kind"), "copies")
    )
    cmp_cols = [TIME] + SENSORS
    prev = previous_row(_clean(spark, root), [BOAT], [SEQ], BLOCK, cmp_cols)
    same = F.col("has_prev")
    for c in cmp_cols:
        same = same & F.col(c).eqNullSafe(F.col("prev_" + c))
    stutter = prev.where(same).select(BOAT, SEQ, F.lit("stutter").alias("kind"), F.lit(2).cast("long").alias("copies"))
    return redelivery.unionByName(stutter)


def date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Day of month, hour and minute of each clean reading's wall-clock time."""
    return _clean(spark, root).select(
        BOAT, SEQ, TIME, F.dayofmonth(TIME).alias("day"), F.hour(TIME).alias("hour"), F.minute(TIME).alias("minute")
    )


def principal_angles(spark: SparkSession, root: str) -> DataFrame:
    """The six signed angles of each clean reading mapped to [-180, 180] degrees."""
    return _clean(spark, root).select(BOAT, SEQ, *[principal_angle(c).alias(c) for c in PRINCIPAL])


def derived_vmg_yaw(spark: SparkSession, root: str) -> DataFrame:
    """VMG = sos * cos(twa) and yaw = principal(heading_true - hog), beside the logged values."""
    return _clean(spark, root).select(
        BOAT, SEQ, "vmg",
        (F.col("sos") * F.cos(F.radians("twa"))).alias("vmg_derived"),
        "yaw",
        principal_angle(F.col("heading_true") - F.col("hog")).alias("yaw_derived"),
    )


def trailing_minute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Trailing one-minute mean of sos per reading (times in [t - 59 s, t]) beside the logged avg_sos."""
    df = _clean(spark, root).where(F.col(TIME).isNotNull()).select(
        BOAT, SEQ, TIME, "avg_sos", "sos", F.timestamp_diff("MICROSECOND", epoch(), F.col(TIME)).alias("_us")
    )
    out = trailing_time_mean(df, [BOAT], "_us", "sos", 59, "sos_1min")
    return out.select(BOAT, SEQ, TIME, "avg_sos", "sos_1min")


def distinct_modes_in_order(spark: SparkSession, root: str) -> DataFrame:
    """Distinct autopilot modes per boat with first seq, count and order of first appearance."""
    from pyspark.sql import Window

    g = (
        _clean(spark, root).where(F.col("mode_pilote").isNotNull())
        .groupBy(BOAT, "mode_pilote").agg(F.min(SEQ).alias("first_seq"), F.count(F.lit(1)).alias("n"))
    )
    return g.withColumn("ord", F.row_number().over(Window.partitionBy(BOAT).orderBy("first_seq")))


def geo_density(spark: SparkSession, root: str, cell_degrees: float = 0.01) -> DataFrame:
    """Readings per latitude/longitude grid cell, per boat, with the tacking readings among them."""
    df = _clean(spark, root).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return df.groupBy(
        BOAT,
        F.floor(F.col("latitude") / cell_degrees).cast("long").alias("cell_lat"),
        F.floor(F.col("longitude") / cell_degrees).cast("long").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("tacking") == 1).alias("n_tacking"))


PERCENTILES = [0.01, 0.05, 0.5, 0.95, 0.99]


def approx_sensor_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (rank error about 1/accuracy) of the 21 numerics, per boat and fleet-wide."""
    df = _clean(spark, root)
    aggs = [F.percentile_approx(c, PERCENTILES, accuracy).alias(c) for c in NUMERIC]
    per_boat = df.groupBy(BOAT).agg(*aggs)
    fleet = df.agg(*aggs).select(F.lit(None).cast("long").alias(BOAT), *NUMERIC)
    wide = per_boat.unionByName(fleet)
    long = wide.select(
        BOAT,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in NUMERIC])).alias("x"),
    ).where(F.col("x.v").isNotNull())
    return long.select(
        BOAT, "x.column_name",
        F.posexplode(F.col("x.v")).alias("i", "value"),
    ).select(BOAT, "column_name", F.element_at(F.array(*[F.lit(p) for p in PERCENTILES]), F.col("i") + 1).alias("p"), "value")


def approx_active_minutes(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sailing minutes per boat and day, and distinct active boats per day."""
    df = _clean(spark, root).where(F.col(TIME).isNotNull()).select(
        BOAT, F.to_date(TIME).alias("day"), trunc_minute(TIME).alias("m")
    )
    per_boat = df.groupBy("day", BOAT).agg(F.approx_count_distinct("m", rsd).alias("minutes"))
    per_day = df.groupBy("day").agg(F.approx_count_distinct(BOAT, rsd).alias("minutes")).select(
        "day", F.lit(None).cast("long").alias(BOAT), "minutes"
    )
    return per_boat.unionByName(per_day)


def silent_boats(spark: SparkSession, root: str) -> DataFrame:
    """Registered boats without readings ('silent') and logging boats missing from the register."""
    counts = tables.sensor_log(spark, root).groupBy(BOAT).agg(F.count(F.lit(1)).alias("n_readings"))
    reg = tables.boats(spark, root).select(BOAT, F.trim("boat_name").alias("boat_name"), F.lit(True).alias("_reg"))
    j = reg.join(counts, BOAT, "full")
    return j.where(F.col("n_readings").isNull() | F.col("_reg").isNull()).select(
        BOAT,
        F.when(F.col("n_readings").isNull(), "silent").otherwise("unregistered").alias("status"),
        "boat_name",
        F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings"),
    )


# Reference SQL (DuckDB dialect, tables as views of the same names) stating
# what some of the jobs above return; tests compare the jobs with it.

READING_GAPS_SQL = """
WITH c AS (SELECT DISTINCT boat_id, seq, date_time FROM sensor_log WHERE date_time IS NOT NULL),
p AS (SELECT boat_id, lag(date_time) OVER (PARTITION BY boat_id ORDER BY date_time, seq) AS gap_start,
             date_time AS gap_end FROM c)
SELECT boat_id, gap_start, gap_end,
       CAST((epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS BIGINT) AS gap_seconds
FROM p WHERE epoch_us(gap_end) - epoch_us(gap_start) > 60000000
"""

UPLOAD_DELAY_SQL = """
WITH c AS (SELECT DISTINCT boat_id, seq, source_file, date_time, received_at FROM sensor_log)
SELECT boat_id, source_file, count(*) AS n, min(date_time) AS first_time, max(date_time) AS last_time,
       min(received_at) AS first_received,
       CASE WHEN max(date_time) IS NOT NULL
            THEN (epoch_us(min(received_at)) - epoch_us(max(date_time))) / 3.6e9 END AS delay_hours
FROM c GROUP BY boat_id, source_file
"""

SILENT_BOATS_SQL = """
WITH n AS (SELECT boat_id, count(*) AS n_readings FROM sensor_log GROUP BY boat_id)
SELECT coalesce(b.boat_id, n.boat_id) AS boat_id,
       CASE WHEN n.boat_id IS NULL THEN 'silent' ELSE 'unregistered' END AS status,
       trim(b.boat_name) AS boat_name,
       CAST(coalesce(n.n_readings, 0) AS BIGINT) AS n_readings
FROM boats b FULL JOIN n ON b.boat_id = n.boat_id
WHERE b.boat_id IS NULL OR n.boat_id IS NULL
"""
