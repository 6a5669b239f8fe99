"""The logger's source-code dictionary: parsing it and renaming raw logger columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import parse_range
from ..sources import tables


def dictionary_entries_of(dictionary: DataFrame) -> DataFrame:
    """One row per code: standard name, trimmed units (blank -> null), numeric range bounds, mapped flag."""
    lo, hi = parse_range("value_range")
    units = F.trim("units")
    return dictionary.select(
        "source_code",
        "column_name",
        F.when(units != "", units).alias("units"),
        lo.alias("range_lo"),
        hi.alias("range_hi"),
        "description",
        F.col("column_name").isNotNull().alias("mapped"),
    )


def dictionary_entries(spark: SparkSession, root: str) -> DataFrame:
    return dictionary_entries_of(tables.sensor_dictionary(spark, root))


def rename_from_dictionary(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rename source-code columns to standard names, attaching units and description as column metadata.

    Codes without a standard name are dropped; columns that are not codes keep
    their names.  The dictionary holds one row per logger code, so it is read
    once on the driver to build a single projection.
    """
    entries = {
        r["source_code"]: r
        for r in dictionary_entries_of(dictionary).select("source_code", "column_name", "units", "description").collect()
    }
    cols = []
    for c in raw.columns:
        e = entries.get(c)
        if e is None:
            cols.append(F.col(c))
        elif e["column_name"] is not None:
            meta = {"units": e["units"], "description": e["description"], "source_code": c}
            cols.append(F.col(c).alias(e["column_name"], metadata=meta))
    return raw.select(*cols)
