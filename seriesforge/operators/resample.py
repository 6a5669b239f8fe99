"""Tumbling-bucket resampling of readings into per-boat minute rows.

One groupBy does all aggregates (means, modes, first time, count); Spark's
partial aggregation combines each bucket map-side before the shuffle, so the
shuffle carries one row per bucket and task instead of every reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import seconds_since_epoch, trunc_seconds
from ..schema import BOAT, CATEGORICAL, MINUTE, NUMERIC, POS, TIME
from .ordered import POS_BLOCK, position, q


def bucket_aggregates(numeric: Sequence[str], categorical: Sequence[str]) -> list:
    """first_ts, n_readings, plain means of numerics and lowest-tie modes of categoricals."""
    return [
        F.expr(f"min({q(TIME)}) AS first_ts"),
        F.expr("count(1) AS n_readings"),
        *[F.expr(f"avg({q(c)}) AS {q(c)}") for c in numeric],
        *[F.expr(f"mode({q(c)}, true) AS {q(c)}") for c in categorical],
    ]


def minute_rows(
    filled: DataFrame,
    width_seconds: int = 60,
    numeric: Sequence[str] = NUMERIC,
    categorical: Sequence[str] = CATEGORICAL,
) -> DataFrame:
    """One row per (boat_id, bucket start) over readings with a time; no position yet."""
    df = filled.where(F.col(TIME).isNotNull()).withColumn(MINUTE, trunc_seconds(TIME, width_seconds))
    return df.groupBy(BOAT, MINUTE).agg(*bucket_aggregates(numeric, categorical))


def add_position(minutes: DataFrame, block_minutes: int = POS_BLOCK) -> DataFrame:
    """pos = 0-based rank of the bucket within its boat, computed block-wise in time."""
    blk = F.floor(seconds_since_epoch(MINUTE) / F.lit(60 * block_minutes)).cast("long")
    out = position(minutes.withColumn("_tblk", blk), [BOAT], [MINUTE], "_tblk", POS)
    return out.drop("_tblk")


def minute_table(
    filled: DataFrame,
    width_seconds: int = 60,
    numeric: Sequence[str] = NUMERIC,
    categorical: Sequence[str] = CATEGORICAL,
    block_minutes: int = POS_BLOCK,
) -> DataFrame:
    """The minute table: boat_id, minute, pos, first_ts, n_readings, means, modes."""
    rows = minute_rows(filled, width_seconds, numeric, categorical)
    out = add_position(rows, block_minutes)
    return out.select(BOAT, MINUTE, POS, "first_ts", "n_readings", *numeric, *categorical)


def minute_table_by_parts(filled: DataFrame) -> DataFrame:
    """Group by (day of month, hour, minute) only, so equal minutes of different months merge."""
    df = filled.where(F.col(TIME).isNotNull()).select(
        "*",
        F.dayofmonth(TIME).alias("day"),
        F.hour(TIME).alias("hour"),
        F.minute(TIME).alias("minute"),
    )
    return df.groupBy(BOAT, "day", "hour", "minute").agg(*bucket_aggregates(NUMERIC, CATEGORICAL))
