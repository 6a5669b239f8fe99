"""Ranked lexical search: the best documents for each item, with exact scores.

One scan of the documents keeps, of every text, only its length and the counts
of terms that some item asks for.  With the statistics of the whole corpus each
count becomes an impact: what the term adds to a document's score.  Each task
then holds lists of (document, impact) by falling impact and reads them from the
top, all terms of an item side by side, without ever looking a document up.
What has been read gives a lower bound of each score; the next impact of each
list bounds what is still to come.  Reading goes on until it is certain which
documents are among the best, and what their scores are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesforge import session
from seriesforge.llm import rows, words

#: Text of items searched for at once, in bytes; more items take more scans of the documents.
ITEM_BYTES = 4 << 20
#: Entries of each list read in the first round; every round reads twice as many.
FIRST_READ = 64


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the ranges [first, last), and the number of the range that each is from."""
    size = last - first
    of = np.repeat(np.arange(len(first)), size)
    return np.arange(len(of)) + (first - np.cumsum(size) + size)[of], of


@dataclass
class Items:
    """Items of one block: the sorted hashes of their terms, and each item's terms as places in these."""

    ids: pa.Array
    id_type: str
    terms: np.ndarray
    of_item: list[np.ndarray]

    @classmethod
    def parse(cls, df: DataFrame) -> Items:
        table = df.toArrow()
        found: list[np.ndarray] = []
        for part in words.text_slices(table.column("text")):
            starts, ends = part.spans(words.NOT_ALPHANUMERIC)
            hashes = words.span_hash(part.hashes(True), starts, ends)
            found += map(np.unique, np.split(hashes, np.searchsorted(starts, part.offsets[1:-1])))
        terms = np.unique(np.concatenate([np.zeros(1, np.uint64), *found]))  # never empty
        return cls(table.column("item_id").combine_chunks(), df.schema["item_id"].dataType.simpleString(), terms, [np.searchsorted(terms, f) for f in found])


def postings(docs: DataFrame, terms: np.ndarray, id_column: str, text_column: str) -> DataFrame:
    """Per document with any term: its id, its number of terms n, and places and counts of the wanted ones."""
    plain = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            for part in words.text_slices(batch.column(1)):
                starts, ends = part.spans(words.NOT_ALPHANUMERIC)
                of, hashes = part.owner(starts), words.span_hash(part.hashes(True), starts, ends)
                n = np.bincount(of, minlength=len(part))
                at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                hit = wanted[at] == hashes
                pair, times = np.unique(of[hit] * len(wanted) + at[hit], return_counts=True)
                some = np.flatnonzero(n)
                ends = np.r_[0, np.searchsorted(pair, (some + 1) * len(wanted))].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(some + part.first)), pa.array(n[some]),
                     pa.ListArray.from_arrays(ends, (pair % len(wanted)).astype(np.int32)), pa.ListArray.from_arrays(ends, times.astype(np.int32))],
                    ["doc_id", "n", "terms", "times"])

    return plain.mapInArrow(count, f"doc_id {plain.schema['doc_id'].dataType.simpleString()}, n long, terms array<int>, times array<int>")


def best_of_lists(doc: np.ndarray, impact: np.ndarray, first: np.ndarray, last: np.ndarray, n_docs: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The k documents with the highest sums of impacts, of those with `least` or more, and their sums.

    List i is doc[first[i]:last[i]] with falling impacts.  Of equal sums the
    lower document number comes first.  Entries are only read in order.
    """
    lower = np.zeros(n_docs, np.int64)
    read_doc, read_list = np.zeros(0, np.int64), np.zeros(0, np.int64)
    alive, closed = np.ones(n_docs, bool), False
    at, step = first, FIRST_READ
    while True:
        upto = np.minimum(at + step, last)
        entry, of = _ranges(at, upto)
        if closed:  # no document that hasn't been met can be among the best any more
            keep = alive[doc[entry]]
            entry, of = entry[keep], of[keep]
        np.add.at(lower, doc[entry], impact[entry])
        read_doc, read_list = np.r_[read_doc, doc[entry]], np.r_[read_list, of]
        at, step = upto, 2 * step
        ahead = np.where(at < last, impact[np.minimum(at, last - 1)], 0)
        to_come = np.full(n_docs, ahead.sum())
        np.subtract.at(to_come, read_doc, ahead[read_list])
        bar = max(least, 1, int(np.partition(lower, n_docs - k)[n_docs - k]) if n_docs >= k else 0)
        alive = lower + to_come >= bar
        closed = ahead.sum() < bar
        if closed and not to_come[alive].any():
            found = np.flatnonzero(alive)
            found = found[np.argsort(-lower[found], kind="stable")][:k]
            return found, lower[found]


def _search_block(docs: DataFrame, items: Items, k: int, id_column: str, text_column: str) -> DataFrame:
    """Candidates (item, item_id, doc_id, score) from all tasks; an item's k best documents are among them."""
    spark, kept = docs.sparkSession, rows.stored(postings(docs, items.terms, id_column, text_column), "postings")
    n_docs, n_terms = kept.agg(F.count("*"), F.sum("n")).first()
    df = np.zeros(len(items.terms), np.int64)
    counted = kept.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # a row per wanted term at most
    df[counted.column("term").to_numpy()] = counted.column("count").to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(x) + 1))) for x in df], np.int64)
    shared = spark.sparkContext.broadcast((items, weight))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weight = shared.value
        best = [np.zeros(k, np.int64)] * len(items.of_item)  # the highest scores that this task has met
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column(0), null_placement="at_start"))
            term, times = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            length = 50 + (50 * batch.column(1).to_numpy() * n_docs) // n_terms
            doc = np.repeat(np.arange(len(batch)), batch.column(2).value_lengths().to_numpy())
            impact = weight[term] * ((1_000_000_000 * times) // (1000 * times + 20 * length[doc]))
            order = np.lexsort((-impact, term))
            term, doc, impact = term[order], doc[order], impact[order]
            first, last = (np.searchsorted(term, np.arange(len(weight)), side=s) for s in ("left", "right"))
            for i, own in enumerate(items.of_item):
                own = own[first[own] < last[own]]
                if len(own):
                    found, score = best_of_lists(doc, impact, first[own], last[own], len(batch), k, int(best[i][-1]))
                    best[i] = -np.sort(-np.r_[best[i], score])[:k]
                    item = pa.array(np.full(len(found), i))
                    yield pa.RecordBatch.from_arrays([item, items.ids.take(item), batch.column(0).take(pa.array(found)), pa.array(score)],
                                                     ["item", "item_id", "doc_id", "score"])

    return kept.mapInArrow(search, f"item long, item_id {items.id_type}, doc_id {kept.schema['doc_id'].dataType.simpleString()}, score long")


def best_matches(docs: DataFrame, items: DataFrame, k: int = 50, id_column: str = "doc_id", text_column: str = "text",
                 item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Per item the k documents with the highest scores above 0: item_id, rank (from 1), doc_id and score.

    Equal scores are ranked by rising document id, null first.  A null text has
    no terms.  Items equal in id and text count once; those that share an id
    but not the text are ranked apart.  Repeated documents take a rank each.
    """
    spark = docs.sparkSession
    session.workers_can_import(spark)
    items = items.select(F.col(item_id_column).alias("item_id"), F.col(item_text_column).alias("text")).distinct()
    n_blocks = max(1, -(-rows.total_bytes(items, "text") // ITEM_BYTES))
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)))
    found = [_search_block(docs, Items.parse(items.where(F.col("block") == b)), k, id_column, text_column) for b in range(n_blocks)]
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = [f.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) for f in found]
    return reduce(DataFrame.unionByName, ranked).select(F.col("item_id").alias(item_id_column), "rank", F.col("doc_id").alias(id_column), "score")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return best_matches(rows.read_table(spark, folder, "documents"), rows.read_table(spark, folder, "benchmark"))
