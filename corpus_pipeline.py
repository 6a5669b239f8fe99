"""Preparing a text corpus for training, from raw documents to packed sequences.

STAGES run in order.  Each takes (spark, docs, folder) and works on all that the
stage before kept; `run` writes every result to the shared scratch folder, so a
failed stage can start again from there.  All stages but the last return the
columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge.llm import contamination, linedup, neardup, packing, quality, rows


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject; labels teach what is abusive."""
    stems = quality.abusive_stems(docs, rows.read_table(spark, folder, "labels"))
    return quality.keep_good(docs, abusive=[*quality.ABUSIVE_WORDS, *stems])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document of which nothing is left goes."""
    cut = linedup.remove_repeats(docs, runs_column="removed_runs")
    runs = cut.columns[-1]
    return (cut.where(F.col(runs).isNull() | F.col("text").rlike(r"[^ \t-\r]"))
            .withColumn("n_chars", F.when(F.col(runs).isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long"))).drop(runs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return neardup.one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.without_items(docs, rows.read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of at most 4096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_texts),
    ("line_dedup", cut_repeated_passages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in folder."""
    docs = rows.read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = rows.stored(stage(spark, docs, folder), name)
    return docs
