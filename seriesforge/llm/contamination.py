"""Finding benchmark items in training text, also when copies were edited.

Five-word seeds of the items find the passages of the corpus that may hold
one.  Each passage and item that share a seed are then aligned word by word
(Smith-Waterman), which tolerates words that were changed, dropped or put in.
Pairs with too few words in common to reach the least score aren't aligned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge import session
from seriesforge.llm import rows, words

SEED_WORDS = 5
#: Share of an item's words that an alignment must score, and the least score in words.
LEAST_SHARE, LEAST_WORDS = 0.6, 8
#: Bits of the seed filter for each seed, at most in all (32 MB), and bits set for each.
FILTER_BITS, MOST_BITS, FILTER_HASHES = 64, 1 << 28, 4


def _seeds(part: words.TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the text of each, the hash of the seed from each on, and whether that seed is within one text."""
    starts, ends = part.spans(words.NOT_ALPHANUMERIC)
    hashes = words.span_hash(part.hashes(False), starts, ends)
    text = part.owner(starts)
    seeds = words.ngram_hash(hashes, SEED_WORDS)
    return hashes, text, seeds, text[: len(seeds)] == text[SEED_WORDS - 1 :][: len(seeds)]


def benchmark_items(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Items as (item_id, words, seeds): hashed words and the seeds among them.

    An item of fewer than five words, or none at all, has no seed and is never found.
    """
    plain = benchmark.select(F.col(id_column).alias("item_id"), F.col(text_column).alias("text"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashed, seeds = [], []
            for part in words.text_slices(pc.utf8_lower(batch.column(1))):
                word, text, seed, whole = _seeds(part)
                for i in range(len(part)):
                    lo, hi = np.searchsorted(text, [i, i + 1])
                    hashed.append(word[lo:hi].tobytes())
                    seeds.append(np.unique(seed[lo:hi][whole[lo:hi]]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(hashed, pa.binary()), pa.array(seeds, pa.list_(pa.int64()))],
                ["item_id", "words", "seeds"])

    kind = plain.schema["item_id"].dataType.simpleString()
    return plain.mapInArrow(split, f"item_id {kind}, words binary, seeds array<long>")


def _place(seeds: np.ndarray, k: int, bits: int) -> np.ndarray:
    """The bit that the filter's k-th hash gives each seed."""
    return words.mix(seeds + np.uint64(0x632BE59BD9B4E019 * k % (1 << 64))) & np.uint64(bits - 1)


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter over the seeds as a bit array of at most 32 MB, built by Spark.

    However many seeds there are, no more than MOST_BITS / 8 bytes reach the
    driver.  A fuller filter only lets more text through to the exact join.
    """
    bits = 1 << 12
    while bits < min(MOST_BITS, FILTER_BITS * seeds.count()):
        bits *= 2

    def set_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.unique(np.concatenate([_place(batch.column(0).to_numpy().view(np.uint64), k, bits) for k in range(FILTER_HASHES)]))
            yield pa.RecordBatch.from_arrays(
                [pa.array((places >> np.uint64(3)).astype(np.int64)), pa.array(1 << (places & np.uint64(7)).astype(np.int64))], ["at", "bit"])

    found = seeds.select("seed").mapInArrow(set_bytes, "at long, bit long").groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(bits // 8, np.uint8)
    out[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return out


def passages(docs: DataFrame, known: np.ndarray, reach: int, id_column: str, text_column: str) -> DataFrame:
    """The stretches of every text within `reach` words of a possible seed.

    Rows are (passage, doc_id, words, seeds); overlapping stretches are one passage.
    """
    plain = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            owner, hashed, seeds = [], [], []
            for part in words.text_slices(pc.utf8_lower(batch.column(1))):
                word, text, seed, whole = _seeds(part)
                at = np.flatnonzero(whole)
                for k in range(FILTER_HASHES):
                    place = _place(seed[at], k, 8 * len(table))
                    at = at[(table[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]
                if not len(at):
                    continue
                low = np.maximum(at - reach, np.searchsorted(text, text[at]))
                high = np.minimum(at + SEED_WORDS + reach, np.searchsorted(text, text[at], side="right"))
                first = np.flatnonzero(np.r_[True, low[1:] > np.maximum.accumulate(high)[:-1]] | np.r_[True, text[at][1:] != text[at][:-1]])
                for a, b in zip(first, [*first[1:], len(at)]):
                    owner.append(part.first + text[at[a]])
                    hashed.append(word[low[a] : high[b - 1]].tobytes())
                    seeds.append(np.unique(seed[at[a:b]]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(number, number + len(owner))), batch.column(0).take(pa.array(owner, pa.int64())),
                 pa.array(hashed, pa.binary()), pa.array(seeds, pa.list_(pa.int64()))], ["passage", "doc_id", "words", "seeds"])
            number += len(owner)

    kind = plain.schema["doc_id"].dataType.simpleString()
    return plain.mapInArrow(look, f"passage long, doc_id {kind}, words binary, seeds array<long>")


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> int:
    """Best local alignment score: 1 for an equal word, -1 for a changed, dropped or added one."""
    at = np.arange(len(passage) + 1)
    above, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        here = np.zeros(len(passage) + 1, np.int64)
        here[1:] = np.maximum(above[:-1] + np.where(passage == word, 1, -1), above[1:] - 1)
        np.maximum(here, 0, out=here)
        above = np.maximum.accumulate(here + at) - at  # words added in a row
        best = max(best, int(above.max()))
    return best


def least_score(item_words: int) -> float:
    """The alignment score from which an item of so many words counts as found."""
    return max(LEAST_SHARE * item_words, min(item_words, LEAST_WORDS))


def score(item: np.ndarray, passage: np.ndarray) -> int:
    """The alignment score, or 0 if the item has too few of its words in the passage to be found."""
    return smith_waterman(item, passage) if np.isin(item, passage).sum() >= least_score(len(item)) else 0


def find_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents that hold a benchmark item: one row (doc_id, item_id, item_words, score) for each pair.

    score is the best alignment in words.  A pair counts from 60 % of the
    item's words and from 8 words on; an item of 5 to 7 words must be there in
    full, and one of fewer words is never found.  Null and empty texts hold nothing.
    """
    spark = docs.sparkSession
    session.workers_can_import(spark)
    items = rows.stored(benchmark_items(benchmark), "benchmark-items")
    seeds = items.select("item_id", F.explode("seeds").alias("seed"))
    reach = items.agg(F.max(F.length("words"))).first()[0] or 0
    found = rows.stored(passages(docs, seed_filter(seeds.select("seed").distinct()), reach // 8, id_column, text_column), "passages")

    hits = found.select("passage", F.explode("seeds").alias("seed"))
    pairs = (hits.join(seeds, "seed").select("passage", "item_id").distinct()
             .join(found.select("passage", "doc_id", F.col("words").alias("text_words")), "passage")
             .join(items.select("item_id", F.col("words").alias("item_words")), "item_id")
             .select("doc_id", "item_id", "text_words", "item_words"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, wanted = (batch.column(i).to_pylist() for i in (2, 3))
            scores = [score(np.frombuffer(b, np.uint64), np.frombuffer(a, np.uint64)) for a, b in zip(texts, wanted)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(b) // 8 for b in wanted], pa.int64()), pa.array(scores, pa.int64())],
                ["doc_id", "item_id", "item_words", "score"])

    kinds = ", ".join(f"{c} {pairs.schema[c].dataType.simpleString()}" for c in ("doc_id", "item_id"))
    scored = pairs.mapInArrow(align, f"{kinds}, item_words long, score long")
    enough = F.greatest(F.lit(LEAST_SHARE) * F.col("item_words"), F.least("item_words", F.lit(LEAST_WORDS)))
    return (scored.where(F.col("score") >= enough)
            .groupBy("doc_id", "item_id").agg(F.max("item_words").alias("item_words"), F.max("score").alias("score")))


def without_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """docs without the rows that hold a benchmark item; all columns stay."""
    key = rows.free_name(docs, "row_key")
    keyed = docs.withColumn(key, rows.row_key(id_column, text_column))
    found = rows.stored(find_items(keyed, benchmark, key, text_column).select(F.col("doc_id").alias(key)).distinct(), "contaminated")
    return keyed.join(found, key, "left_anti").drop(key)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its alignment score."""
    return find_items(rows.read_table(spark, folder, "documents"), rows.read_table(spark, folder, "benchmark"))
