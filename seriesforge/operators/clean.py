"""Cleaning of delivered readings: NaN codes, repeats and forward fill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from ..schema import BOAT, READING_COLUMNS, SEQ
from ..session import shuffle_partitions
from .ordered import SEQ_BLOCK, forward_fill, q, with_block

BLOCK = "_blk"


def nan_as_null(df: DataFrame) -> DataFrame:
    """Read NaN in every floating column as null (NaN is an instrument error code)."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    return df.selectExpr(*[f"CASE WHEN isnan({q(c)}) THEN NULL ELSE {q(c)} END AS {q(c)}" if c in floats else q(c)
                           for c in df.columns])


def clean_readings(raw: DataFrame, block_size: int = SEQ_BLOCK) -> DataFrame:
    """One row per (boat_id, seq) with NaN read as null, plus a block column `_blk`.

    Rows equal in (boat_id, seq) are exact copies, so keeping any one is exact.
    The data is hash-partitioned by (boat_id, block of seq) once; the
    de-duplication and every later per-boat ordered step reuse that layout, so
    the log is shuffled a single time and a hot boat spreads over many tasks.
    Their number is given: Spark would join them by the size of their packed
    rows, which take many times as much memory once they are grouped and sorted.
    """
    df = with_block(nan_as_null(raw.select(*READING_COLUMNS)), SEQ, block_size, BLOCK)
    return df.repartition(shuffle_partitions(df.sparkSession), BOAT, BLOCK).dropDuplicates([BOAT, BLOCK, SEQ])


def fill_readings(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Forward fill per boat in seq order (every column by default, time and label included)."""
    cols = columns or [c for c in READING_COLUMNS if c not in (BOAT, SEQ)]
    return forward_fill(clean, [BOAT], [SEQ], BLOCK, cols)


def filled_readings(raw: DataFrame, block_size: int = SEQ_BLOCK) -> DataFrame:
    """Clean, then forward-filled readings; keeps the `_blk` column."""
    return fill_readings(clean_readings(raw, block_size))
