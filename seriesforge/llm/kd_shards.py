"""Sharding by a k-d tree: shards of equal size that each hold a small range of the metadata.

The tree splits the documents again and again along the metadata column that
spreads them most, at the point where both sides get their share of the bytes,
until every leaf has the target size.  A reader that filters by metadata then
needs few shards.  Documents with equal texts stay together, so that copies
don't end up on both sides of a training split; only a group too large for that
is dealt out in pieces.

A split point is found digit by digit: Spark adds up the bytes by the leading
digit of the key, picks the digit in which the share is reached, and looks at
the next digit within it.  So no rows are sorted, and no task sees more than
one sum for each value of a digit.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesforge.llm import rows

#: Bits of a place on one axis, of the number that orders documents in one place, and of a digit of both together.
PLACE_BITS, TIE_BITS, DIGIT_BITS = 24, 24, 12
#: Equal texts are dealt out in pieces if they have more than this part of a shard's bytes or rows.
LARGEST_GROUP = 1 / 32
#: Documents numbered in one group.
NUMBERED_TOGETHER = 50_000

TEXT = ["text_hash", "text_crc32", "size"]


def _axis(docs: DataFrame, column: str) -> Column:
    """A column as a double in the same order; of strings, six characters after the start that all share."""
    kind = docs.schema[column].dataType.typeName()
    if kind == "string":
        low, high = docs.agg(F.min(column), F.max(column)).first()
        start = len(os.path.commonprefix([low or "", high or ""]))
        return F.conv(F.rpad(F.substring(F.hex(F.substring(column, start + 1, 6)), 1, 12), 12, "0"), 16, 10).cast("double")
    if kind in ("date", "timestamp", "timestamp_ntz"):
        return F.unix_micros(F.col(column).cast("timestamp")).cast("double")
    value = F.col(column).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def _points(texts: DataFrame, n_axes: int, shards: int) -> tuple[DataFrame, DataFrame]:
    """The texts with their piece, and one point per group of equal texts and piece: its bytes, tie and places.

    A group lies where its lowest values put it, null being lowest.
    """
    axes = [f"axis{i}" for i in range(n_axes)]
    whole = texts.agg(F.sum("size").alias("bytes"), F.count("*").alias("n"), *[f(a).alias(f"{f.__name__}_{a}") for a in axes for f in (F.min, F.max)]).first()
    part = F.greatest(F.col("n") * F.col("size") / (whole["bytes"] or 1), F.col("n") / (whole["n"] or 1)) * (shards / LARGEST_GROUP)
    # Every such group has more than a fixed part of all bytes or rows, so there are few at any size of the corpus.
    large = texts.groupBy(*TEXT).agg(F.count("*").alias("n")).select(*TEXT, F.ceil(part).alias("pieces")).where("pieces > 1")
    dealt = rows.stored(texts.join(F.broadcast(large), TEXT, "left").withColumn(
        "piece", F.pmod(F.xxhash64("id"), F.coalesce("pieces", F.lit(1)))).drop("pieces"), "shard-texts")

    def place(axis: str) -> Column:
        low, high = whole[f"min_{axis}"], whole[f"max_{axis}"]
        if low is None or low == high:
            return F.lit(0).cast("long")
        return F.coalesce(((F.min(axis) - low) / (high - low) * ((1 << PLACE_BITS) - 1)).cast("long"), F.lit(0))

    tie = F.shiftrightunsigned(F.xxhash64(*TEXT, "piece"), 64 - TIE_BITS)
    points = dealt.groupBy(*TEXT, "piece").agg(F.sum("size").alias("bytes"), F.array(*map(place, axes)).alias("places")).withColumn("tie", tie)
    return dealt, points


def _key() -> Column:
    """Orders the documents of a node along its axis; null where the node isn't split."""
    return F.shiftleft(F.element_at("places", F.col("axis")), TIE_BITS) + F.col("tie")


def _cuts(points: DataFrame, n_axes: int) -> DataFrame:
    """For each node of several leaves: the axis that it spreads along most (from 1), and the last key of its left side."""
    spread = F.array(*[F.max(F.col("places")[i]) - F.min(F.col("places")[i]) for i in range(n_axes)])
    nodes = points.where("leaves > 1").groupBy("node", "leaves").agg(F.sum("bytes").alias("bytes"), spread.alias("spread")).select(
        "node", F.array_position("spread", F.array_max("spread")).cast("int").alias("axis"), F.lit(0).cast("long").alias("key"),
        (F.col("bytes") * F.floor(F.col("leaves") / 2) / F.col("leaves")).alias("left"))
    running = Window.partitionBy("node").orderBy("key")
    for shift in range(PLACE_BITS + TIE_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        nodes = rows.stored(nodes, "shard-nodes")
        sums = (points.join(F.broadcast(nodes.select("node", "axis", "left", F.col("key").alias("above"))), "node").withColumn("key", F.shiftright(_key(), shift))
                .where(F.shiftright("key", DIGIT_BITS) == F.col("above")).groupBy("node", "axis", "left", "key").agg(F.sum("bytes").alias("bytes")))
        reached = sums.withColumn("upto", F.sum("bytes").over(running)).where("upto >= left")
        nodes = reached.groupBy("node", "axis").agg(F.min(F.struct("key", (F.col("left") - F.col("upto") + F.col("bytes")).alias("left"), "bytes")).alias("x")).select("node", "axis", "x.*")
    return nodes.select("node", "axis", (F.col("key") - (2 * F.col("left") < F.col("bytes")).cast("long")).alias("last"))


def _leaves(points: DataFrame, n_axes: int, shards: int) -> DataFrame:
    """Split the points into as many leaves as there are shards; `node` is the first shard of each node, at last its only one."""
    points = rows.stored(points.withColumns({"node": F.lit(0), "leaves": F.lit(shards)}), "shard-points")
    half = F.floor(F.col("leaves") / 2).cast("int")
    for _ in range((shards - 1).bit_length()):
        split = points.join(F.broadcast(_cuts(points, n_axes)), "node", "left")  # fewer rows than shards
        right = _key() > F.col("last")
        points = rows.stored(split.select(
            *TEXT, "piece", "bytes", "places", "tie", F.when(right, F.col("node") + half).otherwise(F.col("node")).alias("node"),
            F.when(right, F.col("leaves") - half).when(F.col("leaves") > 1, half).otherwise(1).alias("leaves")), "shard-points")
    return points


def shard_documents(docs: DataFrame, columns: Sequence[str], shards: int | None = None, target_bytes: int = 256 << 20,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, size, text_crc32, shard and slot (its number within the shard, from 0).

    `columns` name metadata of numbers, times or strings.  Without `shards`
    there are as many as it takes to come near the target.  A document's size
    is its text's length in UTF-8 bytes plus 1; a null text counts as empty.
    Null, NaN and infinite metadata count as the lowest value.  Repeated rows
    get a slot each.  An empty table has no rows in any shard.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = rows.stored(docs.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"), *[_axis(docs, c).alias(f"axis{i}") for i, c in enumerate(columns)]), "shard-sizes")
    n, size = texts.agg(F.count("*"), F.sum("size")).first()
    shards = shards or max(1, round((size or 0) / target_bytes))
    dealt, points = _points(texts, len(columns), shards)
    leaves = _leaves(points, len(columns), shards).select(*TEXT, "piece", F.col("node").alias("shard"))
    block = F.pmod(F.xxhash64("id", "text_hash"), F.lit(max(1, -(-n // NUMBERED_TOGETHER))))
    placed = rows.stored(dealt.join(leaves, [*TEXT, "piece"]).select("id", "size", "text_crc32", "text_hash", "shard", block.alias("block")), "sharded")
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy("shard", "block").orderBy("id", "text_hash")) - 1
    return placed.withColumn("nth", nth).join(before, ["shard", "block"]).select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("before") + F.col("nth")).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal size, each with a small range of sources, languages and lengths."""
    found = shard_documents(rows.read_table(spark, folder, "documents"), ["source", "lang", "n_chars"], shards=8)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
