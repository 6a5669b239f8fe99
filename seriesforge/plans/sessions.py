"""Sailing sessions: stretches of a boat's log without a pause of more than 30 minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import haversine_nm, micros_between, seconds_since_epoch
from ..operators.clean import clean_readings
from ..operators.ordered import TIME_BLOCK_SECONDS, previous_row, running_sum
from ..schema import BOAT, SEQ, TIME
from ..sources import tables


def sessionize(clean: DataFrame, pause_seconds: int = 1800, keep: tuple[str, ...] = ()) -> DataFrame:
    """session_id (1-based per boat) for readings with a time, ordered by time then seq.

    A session starts at a boat's first reading and after every pause longer
    than pause_seconds.  The previous reading and the running count of starts
    are both found block-wise in time, so one busy boat is spread over many tasks.
    """
    df = clean.where(F.col(TIME).isNotNull()).select(BOAT, SEQ, TIME, *keep).withColumn(
        "_tb", F.floor(seconds_since_epoch(TIME) / TIME_BLOCK_SECONDS).cast("long")
    )
    prev = previous_row(df, [BOAT], [TIME, SEQ], "_tb", [TIME, *[c for c in keep if c in ("latitude", "longitude")]])
    gap = micros_between(F.col("prev_" + TIME), F.col(TIME))
    flagged = prev.withColumn("_new", (~F.col("has_prev") | (gap > pause_seconds * 1_000_000)).cast("long"))
    return running_sum(flagged, [BOAT], [TIME, SEQ], "_tb", F.col("_new"), "session_id")


def sailing_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every timed clean reading with the id of its sailing session."""
    s = sessionize(clean_readings(tables.sensor_log(spark, root)))
    return s.select(BOAT, SEQ, "session_id")


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per session: start, end, readings, mean wind speed, tacking share, distance sailed, boat details."""
    keep = ("tws", "tacking", "latitude", "longitude")
    s = sessionize(clean_readings(tables.sensor_log(spark, root)), keep=keep)
    step = F.when(
        (F.col("_new") == 0)
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("prev_latitude").isNotNull() & F.col("prev_longitude").isNotNull(),
        haversine_nm(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude")),
    )
    g = s.groupBy(BOAT, "session_id").agg(
        F.min(TIME).alias("start_time"),
        F.max(TIME).alias("end_time"),
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("tws").alias("mean_tws"),
        F.avg("tacking").alias("tacking_share"),
        F.coalesce(F.sum(step), F.lit(0.0)).alias("distance_nm"),
    )
    reg = tables.boats(spark, root).select(BOAT, F.trim("boat_name").alias("boat_name"), F.trim("boat_class").alias("boat_class"))
    return g.join(reg, BOAT, "left")
