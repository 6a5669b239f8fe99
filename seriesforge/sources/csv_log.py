"""Logger files delivered as comma-separated text.

Files have a header line with the names of READING_COLUMNS.  An empty field is
null and NaN an instrument's error code; text may be quoted and hold commas,
quotes and line breaks.  Times are text: date_time is boat-local, received_at UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.columns import nan_to_null
from ..schema import BOAT, READING_COLUMNS, RECEIVED, SENSOR_LOG_SCHEMA, SENSORS, TIME
from ..session import cut_lineage

#: The date_time of a record as it was delivered.
TIME_TEXT = "date_time_text"
#: Stands for a field without text, which is null; a quoted empty text stays one.
NO_TEXT = "\x00"
#: Where the path of a file gives the boat and the file's number within the boat.
FILE_NUMBER = r"boat_id=(\d+)/file_no=(\d+)/"


def read_csv_log(spark: SparkSession, path: str) -> DataFrame:
    """Readings with the columns and types of the sensor log, plus date_time_text.

    A time that can't be read is null.  The result doesn't depend on the
    session's time zone.
    """
    schema = StructType([StructField(f.name, StringType()) if f.name in (TIME, RECEIVED) else f for f in SENSOR_LOG_SCHEMA.fields])
    text = spark.read.schema(schema).csv(path, header=True, enforceSchema=False, multiLine=True, quote='"', escape='"',
                                         nullValue=NO_TEXT, emptyValue="", nanValue="NaN")
    times = {TIME: F.col(TIME).try_cast("timestamp_ntz"), RECEIVED: F.concat(RECEIVED, F.lit("Z")).try_cast("timestamp")}
    return text.select(*[times.get(c, F.col(c)).alias(c) for c in READING_COLUMNS], F.col(TIME).alias(TIME_TEXT))


def read_unnumbered_log(spark: SparkSession, path: str, file_number: str = FILE_NUMBER) -> DataFrame:
    """Readings of files whose lines carry no record number: boat_id, line_no, date_time and the sensors.

    line_no counts the data lines of a boat's files, taken in order, from 0.
    Each file has a header line and may be read in several splits: a line's place
    follows from the split that Spark names in the file's metadata and from the
    line's place within it.  Equal lines and lines without values stay.
    """
    schema = StructType([StructField(TIME, StringType()), *[SENSOR_LOG_SCHEMA[c] for c in SENSORS]])
    text = spark.read.schema(schema).csv(path, header=True, enforceSchema=False, recursiveFileLookup=True, nanValue="NaN")
    file, split = F.col("_metadata.file_path"), ["_file", "_start"]
    part = lambda i: F.regexp_extract(file, file_number, i).cast("long")
    # Written once: the numbers of a split's lines must not change between the two uses.
    lines = cut_lineage(text.select(
        part(1).alias(BOAT), part(2).alias("_no"), file.alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"), F.col(TIME).try_cast("timestamp_ntz").alias(TIME), *[nan_to_null(c).alias(c) for c in SENSORS]))
    earlier = Window.partitionBy(BOAT).orderBy("_no", *split).rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy(BOAT, "_no", *split).agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    splits = splits.select(*split, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # One row per split is less than Spark holds to list the files; the lines stay where they are.
    return lines.join(F.broadcast(splits), split).select(BOAT, (F.col("_before") + F.col("_id") - F.col("_first")).alias("line_no"), TIME, *SENSORS)
