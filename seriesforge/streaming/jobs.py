"""Structured Streaming jobs over logger files and alerts as they arrive.

Every job reads a folder of parquet files with an explicit schema, keeps its
progress in a checkpoint folder (so a stopped job restarts without losing or
repeating rows), and appends to an output table.  `run_until_caught_up`
processes everything present and stops; the same query runs continuously
with a processing-time trigger instead.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType

from ..operators import learners
from ..operators.backtest import saved_models
from ..operators.clean import nan_as_null
from ..operators.features import FeatureSpec, encode
from ..operators.resample import bucket_aggregates
from ..schema import ALERTS_SCHEMA, BOAT, CATEGORICAL, MINUTE, NUMERIC, POS, READING_COLUMNS, SENSOR_LOG_SCHEMA, SEQ, TIME
from ..session import workers_can_import


#: Keeps what a query remembers on disk rather than in memory, and can hold typed lists.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Lets a batch store what it changed, not all that is remembered.
STORE_CHANGES = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
PARTITIONS = "spark.sql.shuffle.partitions"


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of `path` as a stream, oldest first, with an explicit schema.

    files_per_batch bounds a micro-batch; without it a batch takes all files that have arrived.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    spark.conf.set(STORE_CHANGES, "true")
    stream = spark.readStream.schema(schema)
    return (stream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else stream).parquet(path)


def dropped_late_rows(progress: StreamingQueryProgress) -> int:
    """Rows that the watermark dropped in one batch."""
    return sum(int(op["numRowsDroppedByWatermark"]) for op in progress["stateOperators"])


def start(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a query that remembers rows, with one partition of its memory for each core.

    Every batch opens and stores each partition, however few rows it has, so
    more of them make all batches slow.  A query that starts again keeps the number it began with.
    """
    spark = SparkSession.active()
    usual = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, min(int(usual), spark.sparkContext.defaultParallelism))
    try:
        return writer.option("checkpointLocation", checkpoint).start()
    finally:
        spark.conf.set(PARTITIONS, usual)


def run_batches(writer: DataStreamWriter, checkpoint: str, batches: int) -> StreamingQuery:
    """Start the query and stop it once that many batches have ended, whatever input is left.

    A batch that the stop interrupts is done again when the query next starts from its checkpoint.
    """
    q = start(writer, checkpoint)
    while len(q.recentProgress) < batches and not q.awaitTermination(0.1):
        pass
    q.stop()
    return q


def write_batch_partition(rows: DataFrame, batch_id: int, table: str) -> None:
    """Store what one batch gave in a partition of its own, which a repeated batch replaces."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table))


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, late_table: str | None = None, stateful: bool = True) -> StreamingQuery:
    """Start the query, process all available input, wait for it to finish.

    stateful tells whether Spark remembers rows between its batches.
    late_table gets a row (batch_id, n_late) soon after each batch ends, with the
    number of rows that came too late.
    """
    writer = writer.trigger(availableNow=True)
    q = start(writer, checkpoint) if stateful else writer.option("checkpointLocation", checkpoint).start()
    counted: set[int] = set()
    ended = False
    while not ended:
        ended = q.awaitTermination(1)
        for p in q.recentProgress if late_table else []:
            if p["batchId"] not in counted:
                counted.add(p["batchId"])
                write_batch_partition(SparkSession.active().range(1).select(F.lit(dropped_late_rows(p)).cast("long").alias("n_late")), p["batchId"], late_table)
    if q.exception() is not None:
        raise q.exception()
    return q


#: After so many batches the numbers of all records seen are stored together again.
SNAPSHOT_BATCHES = 64


def _is_set(bits: Column, place: Column) -> Column:
    """Whether a bitmap holds a place."""
    byte = F.conv(F.hex(F.substr(bits, (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (place % 8).cast("int")) == 1


def append_unseen(batch: DataFrame, batch_id: int, table: str, seen: str) -> None:
    """Append the records of a batch that no earlier batch had, and note their numbers.

    `seen` holds a bitmap of record numbers for each boat and range of 32,768
    numbers: a few bits for each record ever stored, however late its copy
    comes.  Only bitmaps of earlier batches count, so a batch that is done again
    after a stop gives the same rows.
    """
    spark = batch.sparkSession
    schema = f"{BOAT} long, range long, bits binary, batch_id long"
    snapshot = (batch_id - 1) // SNAPSHOT_BATCHES * SNAPSHOT_BATCHES
    spark.range(0).write.mode("ignore").parquet(seen)
    known = spark.read.schema(schema).parquet(seen).where(F.col("batch_id").between(snapshot, batch_id - 1)).groupBy(BOAT, "range").agg(
        F.bitmap_or_agg("bits").alias("bits"))
    numbered = batch.dropDuplicates([BOAT, SEQ]).withColumn("range", F.bitmap_bucket_number(SEQ))
    new = numbered.join(known, [BOAT, "range"], "left").where(F.col("bits").isNull() | ~_is_set(F.col("bits"), F.bitmap_bit_position(SEQ)))
    write_batch_partition(new.select(*batch.columns), batch_id, table)
    stored = spark.read.schema(StructType([*batch.schema, StructField("batch_id", LongType())])).parquet(table).where(F.col("batch_id") == batch_id)
    noted = stored.groupBy(BOAT, F.bitmap_bucket_number(SEQ).alias("range")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(SEQ)).alias("bits"))
    if batch_id % SNAPSHOT_BATCHES == 0:
        noted = noted.unionByName(known).groupBy(BOAT, "range").agg(F.bitmap_or_agg("bits").alias("bits"))
    write_batch_partition(noted, batch_id, seen)


def ingest_stream(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Append each new logger record once to the clean readings table.

    NaN codes read as null; a record (boat_id, seq) already seen in any earlier
    batch is not written again.  The numbers seen are kept in `{table}_seen`.
    """
    clean = nan_as_null(file_stream(spark, landing, SENSOR_LOG_SCHEMA, files_per_batch).select(*READING_COLUMNS))
    writer = clean.writeStream.foreachBatch(lambda batch, batch_id: append_unseen(batch, batch_id, table, f"{table}_seen"))
    return run_until_caught_up(writer, checkpoint, stateful=False)


def minute_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                  lateness: str = "2 minutes", files_per_batch: int | None = None) -> StreamingQuery:
    """Per-boat minute rows of streamed readings, each emitted once its minute is final.

    A minute is final once the largest reading time seen is `lateness` past
    its end; readings arriving later than that are dropped, and counted by batch in
    the table `{table}_late`.  Copies of a record
    are counted once: the de-duplication key includes the event time, so its
    state is evicted by the same watermark.
    """
    raw = file_stream(spark, landing, SENSOR_LOG_SCHEMA, files_per_batch)
    clean = nan_as_null(raw.select(*READING_COLUMNS)).where(F.col(TIME).isNotNull())
    timed = clean.withColumn("_et", F.col(TIME).cast("timestamp")).withWatermark("_et", lateness)
    once = timed.dropDuplicates([BOAT, SEQ, "_et"])
    agg = once.groupBy(BOAT, F.window("_et", "1 minute").alias("_w")).agg(*bucket_aggregates(NUMERIC, CATEGORICAL))
    rows = agg.select(BOAT, F.col("_w.start").cast("timestamp_ntz").alias(MINUTE), "first_ts", "n_readings",
                      *NUMERIC, *CATEGORICAL)
    writer = rows.writeStream.format("parquet").option("path", table).outputMode("append")
    return run_until_caught_up(writer, checkpoint, f"{table}_late")


def alert_monitor_stream(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Running counts of distinct alerts per boat, model version and hour.

    Resent copies count once however far apart they arrive (alert ids seen are
    kept in the state store).  Each batch writes the new totals of the groups
    it changed into its own partition of `table`, replacing that partition if
    the batch is replayed after a restart; `latest_counts` reads the newest
    totals per group.
    """
    alerts = file_stream(spark, landing, ALERTS_SCHEMA, files_per_batch).dropDuplicates(["alert_id"])
    counts = alerts.groupBy(BOAT, "model_version", F.date_trunc("hour", "minute_ts").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.count_if(F.col("alert") == 1).alias("n_raised"),
        F.count_if(F.col("score").isNull()).alias("n_no_score"),
    )

    writer = counts.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: write_batch_partition(batch, batch_id, table))
    return run_until_caught_up(writer, checkpoint)


def latest_counts(spark: SparkSession, table: str) -> DataFrame:
    """The newest totals per (boat, model version, hour) of an alert monitor table."""
    t = spark.read.parquet(table)
    keys = [BOAT, "model_version", "hour"]
    newest = F.max_by(F.struct("n_alerts", "n_raised", "n_no_score"), "batch_id")
    return t.groupBy(*keys).agg(newest.alias("_c")).select(*keys, "_c.*")


class LagProcessor(StatefulProcessor):
    """Remembers the last n minute rows of each boat, to give each new one its lags."""

    def __init__(self, keep: list[str], cols: list[str], n: int) -> None:
        self.keep, self.cols, self.n = keep, cols, n

    def init(self, handle: StatefulProcessorHandle) -> None:
        row = StructType([StructField(POS, LongType()), *[StructField(c, DoubleType()) for c in self.cols]])
        self.recent = handle.getListState("recent", row)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        yield self.lagged(key, rows)

    def lagged(self, key: tuple, rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
        """The new rows by position, with lags; the last n rows are remembered in their place."""
        new = pd.concat(list(rows)).sort_values(POS, ignore_index=True)
        old = pd.DataFrame(list(self.recent.get()), columns=[POS, *self.cols])
        if len(old) and new[POS].iloc[0] <= old[POS].iloc[-1]:
            raise ValueError(f"boat {key[0]}: position {new[POS].iloc[0]} arrived after {old[POS].iloc[-1]}")
        both = pd.concat([old.astype("float64"), new[[POS, *self.cols]].astype("float64")], ignore_index=True)
        last = both.tail(self.n)
        self.recent.put([(int(r[0]), *[None if pd.isna(x) else float(x) for x in r[1:]]) for r in last.itertuples(index=False)])
        lags = {f"{c}_lag_{k}": both[c].shift(k).to_numpy()[len(old):] for c in self.cols for k in range(1, self.n + 1)}
        return pd.concat([new[self.keep], pd.DataFrame(lags)], axis=1)

    def close(self) -> None:
        pass


class ScoringProcessor(LagProcessor):
    """Scores each new minute row with its boat's model, which is loaded once and then remembered."""

    def __init__(self, spec: FeatureSpec, n_lags: int) -> None:
        base = spec.base_features()
        super().__init__([BOAT, MINUTE, *base], base, n_lags)

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.model = handle.getValueState("model", StructType([StructField("model", BinaryType())]))

    def handleInitialState(self, key: tuple, initialState: pd.DataFrame, timerValues: object) -> None:
        self.model.update((initialState["model"].iloc[0],))

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        features = self.lagged(key, rows)
        if self.model.exists():
            model, low, high, names = pickle.loads(self.model.get()[0])
            complete = features.dropna(subset=names)
            if len(complete):
                score = model.proba(learners.minmax_apply(complete[names].to_numpy(dtype=float), low, high))
                yield complete[[BOAT, MINUTE]].assign(score=score, alert=(score >= 0.5).astype(float))


def stateful_lags(rows: DataFrame, keep: list[str], cols: list[str], n: int) -> DataFrame:
    """Streaming rows of `keep` columns plus lags 1..n of `cols` from the boat's previous rows.

    Rows must arrive in position order per boat; the job fails if a batch goes
    back behind an earlier one, as its lags would be wrong.  The boat's last n rows
    are state, so lags cross batch boundaries and survive a restart.
    """
    workers_can_import(rows.sparkSession)
    names = [f"{c}_lag_{k}" for c in cols for k in range(1, n + 1)]
    out = StructType([*[rows.schema[c] for c in keep], *[StructField(x, DoubleType()) for x in names]])
    return rows.groupBy(BOAT).transformWithStateInPandas(LagProcessor(keep, cols, n), out, "Append", "None")


def lag_stream(spark: SparkSession, landing: str, schema: StructType, table: str, checkpoint: str,
               cols: list[str], n: int = 3, files_per_batch: int | None = None) -> StreamingQuery:
    """Each arriving minute row (boat_id, minute, pos, ...) with lags 1..n of `cols`."""
    lagged = stateful_lags(file_stream(spark, landing, schema, files_per_batch), [BOAT, MINUTE], cols, n)
    writer = lagged.writeStream.format("parquet").option("path", table).outputMode("append")
    return run_until_caught_up(writer, checkpoint)


def scoring_stream(spark: SparkSession, landing: str, schema: StructType, models: str, table: str,
                   checkpoint: str, n_lags: int = 3, files_per_batch: int | None = None, batches: int | None = None) -> StreamingQuery:
    """Tack probability and alert for each arriving minute row with complete features.

    Features are built as for the batch forecast (angle encodings of the
    minute row, lags 1..n_lags from the boat's previous rows, no label).  The
    models saved at `models`, one per boat, are read once, when the query first
    starts.  Boats without one get no scores.  Each batch
    replaces its own partition of `table`, so a replayed batch is not doubled.
    With `batches`, the query stops after so many; else it takes all that has arrived.
    """
    spec = FeatureSpec()
    encoded = encode(file_stream(spark, landing, schema, files_per_batch), spec, with_label=False)
    workers_can_import(spark)
    known = saved_models(spark, models).select(BOAT, "model").groupBy(BOAT)
    scored = encoded.groupBy(BOAT).transformWithStateInPandas(
        ScoringProcessor(spec, n_lags), f"{BOAT} long, {MINUTE} timestamp_ntz, score double, alert double", "Append", "None", initialState=known)
    writer = scored.writeStream.outputMode("append").foreachBatch(lambda batch, batch_id: write_batch_partition(batch, batch_id, table))
    return run_batches(writer, checkpoint, batches) if batches else run_until_caught_up(writer, checkpoint)
