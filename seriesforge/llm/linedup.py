"""Removing passages of lines that an earlier document already holds.

Lines get ids, and the suffixes of every document's line sequence are ranked by
prefix doubling: ranks over 1 line give ranks over 2, 4, ... 32 lines, each with one
shuffle of the suffixes that are still repeated.  A passage counts from
LEAST_WORDS words on.  As every line has a word, such a passage has a repeated
window of at most LEAST_WORDS lines at each place, and two overlapping ranks name
the interval of suffixes that share the window.  These intervals together
cover exactly the maximal repeated runs; all but the first copy are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesforge.llm import rows

#: Shorter repeats, such as greetings or headings, are left alone.
LEAST_WORDS = 50
#: Ranks are made over 2**0 .. 2**(LEVELS - 1) lines; twice the last covers LEAST_WORDS lines.
LEVELS = 6


def _lines(docs: DataFrame, key: str, id_column: str, text_column: str) -> DataFrame:
    """(key, doc, nth, line, hash, length, words) of every line with a word; nth skips the others."""
    line = lambda x, i: F.struct(i.alias("line"), F.xxhash64(x).alias("hash"), F.length(x).alias("length"),
                                 F.size(F.split(F.trim(F.translate(x, "\t\r\x0b\x0c", "    ")), " +")).alias("words"), (F.trim(F.translate(x, "\t\r\x0b\x0c", "    ")) != "").alias("any"))
    lines = F.filter(F.transform(F.split(text_column, "\n"), line), lambda x: x["any"])
    return (docs.select(F.col(key).alias("key"), F.col(id_column).alias("doc"), F.posexplode(lines).alias("nth", "x"))
            .select("key", "doc", "nth", "x.line", "x.hash", "x.length", "x.words"))


def _line_ranks(lines: DataFrame) -> DataFrame:
    """(hash, length, rank) of the lines that occur twice or more; rank counts the suffixes that sort before.

    The order is that of the hashes, so their high bits cut the table into
    even blocks that are ranked on their own.
    """
    ids = lines.groupBy("hash", "length").agg(F.count("*").alias("n")).where("n > 1").withColumn("block", F.shiftright("hash", 48))
    ids = rows.stored(ids, "line-ids")
    blocks = ids.groupBy("block").agg(F.sum("n").alias("n")).select(  # 65,536 rows at most
        "block", F.coalesce(F.sum("n").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"))
    within = Window.partitionBy("block").orderBy("hash", "length").rowsBetween(Window.unboundedPreceding, -1)
    return ids.withColumn("offset", F.coalesce(F.sum("n").over(within), F.lit(0))).join(blocks, "block").select(
        "hash", "length", (F.col("start") + F.col("offset")).alias("rank"))


def suffix_ranks(lines: DataFrame) -> DataFrame:
    """(key, doc, nth, line, words, ranks) of every repeated line.

    ranks[k] places the suffix that starts here among all suffixes by its first
    2**k lines; equal ranks mean equal lines.  It is null where no other suffix
    starts with the same 2**k lines.
    """
    now = lines.join(_line_ranks(lines), ["hash", "length"]).select("key", "doc", "nth", "line", "words", F.array("rank").alias("ranks"))
    now = rows.stored(now, "suffix-ranks")
    for level in range(LEVELS - 1):
        reach = 2**level
        further = Window.partitionBy("key").orderBy("nth").rangeBetween(reach, reach)
        last = F.element_at("ranks", -1)
        pairs = rows.stored(now.withColumn("r1", last).withColumn("r2", F.first(last).over(further)), "rank-pairs")
        counted = pairs.where("r1 is not null").groupBy("r1", "r2").agg(F.count("*").alias("n"))
        smaller = Window.partitionBy("r1").orderBy(F.col("r2").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
        new = (counted.withColumn("rank", F.col("r1") + F.coalesce(F.sum("n").over(smaller), F.lit(0)))
               .where("n > 1 and r2 is not null").select("r1", "r2", "rank"))
        now = rows.stored(pairs.join(new, ["r1", "r2"], "left").select(
            "key", "doc", "nth", "line", "words", F.concat("ranks", F.array("rank")).alias("ranks")), "suffix-ranks")
    return now


def _windows(suffixes: DataFrame) -> DataFrame:
    """(key, nth, size): the shortest stretch of LEAST_WORDS words that starts at each line, and the one that ends there."""
    by_line = Window.partitionBy("key").orderBy("nth")
    summed = suffixes.select("key", "nth", "words", F.sum("words").over(by_line).alias("upto")).withColumn("before", F.col("upto") - F.col("words"))
    ahead = Window.partitionBy("key").orderBy("before").rangeBetween(0, LEAST_WORDS - 1)
    behind = Window.partitionBy("key").orderBy("upto").rangeBetween(1 - LEAST_WORDS, 0)
    found = summed.select("key", "nth", "upto", "before", F.max("nth").over(ahead).alias("last"), F.max("upto").over(ahead).alias("last_upto"),
                          F.min("nth").over(behind).alias("first"), F.min("before").over(behind).alias("first_before"))
    stretch = lambda first, last, words: F.when(words >= LEAST_WORDS, F.struct(first.alias("nth"), (last - first + 1).alias("size")))
    each = F.array(stretch(F.col("nth"), F.col("last"), F.col("last_upto") - F.col("before")),
                   stretch(F.col("first"), F.col("nth"), F.col("upto") - F.col("first_before")))
    return found.select("key", F.explode(F.array_distinct(F.array_compact(each))).alias("w")).select("key", "w.*").where(F.col("size") <= LEAST_WORDS).distinct()


def repeated_runs(docs: DataFrame, key: str, id_column: str, text_column: str) -> DataFrame:
    """(key, runs): for each document the line numbers, first to last, of passages that stand elsewhere before.

    Before means in a document with a smaller id, or further up in the same one.
    """
    lines = rows.stored(_lines(docs, key, id_column, text_column).dropDuplicates(["key", "nth"]), "lines")
    suffixes = suffix_ranks(lines)
    level = F.length(F.bin("size")) - 1  # of the largest power of two within the window
    rank = lambda side: F.element_at(F.col(f"{side}.ranks"), level + 1)
    here = suffixes.select("key", "nth", "doc", "line", "ranks")
    windows = (_windows(suffixes).withColumn("end", F.col("nth") + F.col("size") - F.pow(F.lit(2), level).cast("int")).alias("w")
               .join(here.alias("a"), ["key", "nth"])
               .select("key", "nth", "size", "end", "doc", F.col("line").alias("first"), rank("a").alias("r1"))
               .join(here.select("key", F.col("nth").alias("end"), "ranks").alias("b"), ["key", "end"])
               .select("key", "nth", "size", "doc", "first", "r1", rank("b").alias("r2")).where("r1 is not null and r2 is not null"))
    windows = rows.stored(windows.withColumn("place", F.struct("doc", "key", "nth")), "repeated-windows")
    original = windows.groupBy("size", "r1", "r2").agg(F.min("place").alias("original"))
    copies = windows.join(original, ["size", "r1", "r2"]).where("place != original").select("key", "nth", (F.col("nth") + F.col("size") - 1).alias("last"))

    # Windows that touch or overlap are one run.
    by_start = Window.partitionBy("key").orderBy("nth", "last")
    reached = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    runs = (copies.withColumn("new", (F.coalesce(reached, F.lit(-2)) + 1 < F.col("nth")).cast("int"))
            .withColumn("run", F.sum("new").over(by_start)).groupBy("key", "run").agg(F.min("nth").alias("nth"), F.max("last").alias("last")))
    at = suffixes.select("key", "nth", "line")
    return (runs.join(at, ["key", "nth"]).withColumnRenamed("line", "from")
            .join(at.select("key", F.col("nth").alias("last"), F.col("line").alias("to")), ["key", "last"])
            .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("runs")))


def _without(text: Column, runs: Column) -> Column:
    """The text without the lines of the runs; the text itself where there are none."""
    stays = lambda x, i: ~F.exists(runs, lambda r: i.between(r["from"], r["to"]))
    return F.when(runs.isNull(), text).otherwise(F.array_join(F.filter(F.split(text, "\n"), stays), "\n"))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", runs_column: str | None = None) -> DataFrame:
    """docs with later copies of repeated passages cut out of the text.

    runs_column names an added column with the line numbers that went.  A null
    text stays null.  Rows with equal id and text are one document delivered
    twice and get the same result.
    """
    key, runs = rows.free_name(docs, "row_key"), rows.free_name(docs, runs_column or "runs")
    keyed = docs.withColumn(key, rows.row_key(id_column, text_column))
    found = rows.stored(repeated_runs(keyed, key, id_column, text_column), "repeated-runs").toDF(key, runs)
    # The runs grow with the corpus, and their arrays take more memory than their files: never broadcast them.
    cut = keyed.join(found.hint("merge"), key, "left").withColumn(text_column, _without(F.col(f"`{text_column}`"), F.col(runs)))
    return cut.select(*[F.col(f"`{c}`") for c in docs.columns], *([F.col(runs)] if runs_column else []))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and the runs of lines that were removed."""
    docs = rows.read_table(spark, folder, "documents").select("doc_id", "text")
    cut = remove_repeats(docs, runs_column="removed_runs")
    removed = F.aggregate(F.coalesce("removed_runs", F.array()), F.lit(0), lambda n, r: n + r["to"] - r["from"] + 1)
    return cut.select("doc_id", removed.alias("n_removed_lines"), "removed_runs", "text")
