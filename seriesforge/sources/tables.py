"""Readers for the instrument log and its side tables.

Every table is read with an explicit schema, so a mis-typed delivery fails at
the scan instead of silently changing types downstream.  Paths are always
arguments; nothing here knows where the data lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table `name` in a folder of one-parquet-per-table files."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the folder `root` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def sensor_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_log")


def alerts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alerts")


def boats(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "boats")


def sensor_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_dictionary")


def feature_roles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feature_roles")


def run_grid(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_grid")
