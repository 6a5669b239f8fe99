"""Row identity, column names and scratch tables shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge import session


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name that df doesn't have, whatever the case of its letters."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def row_key(id_column: str, text_column: str) -> Column:
    """A string that is equal only for rows with the same id and the same text.

    Ids may be null or repeated.  Rows that agree in both are one document
    delivered twice.
    """
    return F.concat_ws(":", F.coalesce(F.col(id_column).cast("string"), F.lit("-")),
                       F.hex(F.xxhash64(F.col(text_column))), F.length(F.col(text_column)).cast("string"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df to the session's shared scratch folder and read it back.

    Lost executors then cost a reread, not a recomputation, and what follows
    sees one fixed version of the rows.
    """
    path = session.new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def total_bytes(df: DataFrame, column: str) -> int:
    """Bytes of text in a column, to size the work by."""
    return df.agg(F.sum(F.octet_length(column))).first()[0] or 0
