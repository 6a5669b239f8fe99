"""Rule ledger for text quality: every rule is evaluated once and kept as a bit.

`measure` counts what the rules need in one pass over the whole text.
`ledger` turns the counts into a bitmask of failed rules.  A policy is a set of
rules, so trying another policy or asking what one rule costs needs only
bitwise operations on the stored masks, never the texts again.

Abusive words are learned from labelled texts, in any language: see `abusive_stems`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesforge import session
from seriesforge.llm import rows, words

#: Abusive words in common use, lower case; what labelled texts teach is added to them.
ABUSIVE_WORDS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

#: Labelled texts of each class to learn from, about (chosen by the hash of their ids).
LABELLED = 4000
#: Letters of a stem; a stem must stand in this share of toxic texts, in so many at least,
#: and in so many times the share of clean ones.
STEM_LETTERS, STEM_SHARE, STEM_TEXTS, STEM_LIFT = (4, 12), 0.01, 5, 4

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_letters", "n_upper", "n_abusive")

#: Name and failing condition of each rule, over the measures; the place in this list is its bit.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("upper_case", "n_letters > 0 and 100 * n_upper > 40 * n_letters"),
    ("long_words", "word_chars > 20 * n_words"),
    ("repeated_lines", "n_lines >= 10 and 2 * n_dup_lines > n_lines"),
    ("abusive", "n_abusive >= 2 and 100 * n_abusive >= n_words"),
)

#: Policies by version: the rules that reject a text.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2": tuple(name for name, _ in RULES),
}

_SYMBOLS, _UPPER, _LETTERS, _LINE_END, _FIRST_BYTES = (np.zeros(256, bool) for _ in range(5))
_SYMBOLS[list(b"#*$%&|<>")] = True
_UPPER[65:91] = True
_LETTERS[65:91] = _LETTERS[97:123] = True
_LINE_END[10] = True
_FIRST_BYTES[:128] = _FIRST_BYTES[192:] = True


def policy_mask(policy: str) -> int:
    """The bits of the rules in a policy."""
    return sum(1 << i for i, (name, _) in enumerate(RULES) if name in POLICIES[policy])


def _one_of_each(texts: DataFrame) -> DataFrame:
    """texts (words, toxic) without most copies: of those that share their smallest three-word hash, one stays."""
    three = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 3, F.lit(0))),
                        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(3)]))
    return texts.withColumn("family", F.array_min(three)).dropDuplicates(["toxic", "family"]).drop("family")


def abusive_stems(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> list[str]:
    """Beginnings of words that mark toxic texts, learned from labels (id, toxic 0 or 1).

    About LABELLED texts of each class are read.  A stem is taken if it stands in
    enough toxic texts and is much rarer in clean ones; of stems that always
    come together the longest counts.  Copies of a text count about once.
    Rows with nulls teach nothing, and too few labels give no stems.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col("toxic").isNotNull()).groupBy(F.col(id_column).alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
    size = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 32)) / float(1 << 32)
    sample = known.where(draw < F.when(F.col("toxic") == 1, LABELLED / size.get(1, 1)).otherwise(LABELLED / size.get(0, 1)))
    lower = F.translate(text_column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = F.filter(F.split(lower, r"[\x00-/:-@\[-`{-\x7F]+"), lambda w: w != "")
    # The sample has a few thousand ids, so it can go to every task.
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column)).join(F.broadcast(sample), "id").select("toxic", split.alias("words"))
    texts = rows.stored(_one_of_each(texts.where(F.size("words") > 0)), "labelled-texts")
    total = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}

    least, most = STEM_LETTERS
    long = F.filter(F.array_distinct("words"), lambda w: F.length(w) >= least)
    stems = F.flatten(F.transform(long, lambda w: F.transform(F.sequence(F.lit(least), F.least(F.length(w), F.lit(most))), lambda k: F.left(w, k))))
    counted = (texts.select("toxic", F.explode(F.array_distinct(stems)).alias("stem")).groupBy("stem")
               .agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good")))
    enough = max(STEM_TEXTS, STEM_SHARE * total.get(1, 0))
    lift = (F.col("bad") / max(1, total.get(1, 0))) / ((F.col("good") + 1) / (total.get(0, 0) + 1))
    found = {r["stem"]: r["bad"] for r in counted.where((F.col("bad") >= enough) & (lift >= STEM_LIFT)).collect()}
    implied = {s[:-1] for s, n in found.items() if found.get(s[:-1]) == n}
    kept: set[str] = set()
    for stem in sorted(found.keys() - implied, key=len):
        if not any(stem[:k] in kept for k in range(least, len(stem))):
            kept.add(stem)
    return sorted(kept)


def _stem_hashes(stems: Sequence[str]) -> dict[int, np.ndarray]:
    """Sorted hashes of the stems, by their length in bytes."""
    by_length: dict[int, list[np.uint64]] = {}
    for stem in set(stems):
        part = next(words.text_slices(pa.array([stem])))
        by_length.setdefault(len(part.data), []).append(words.span_hash(part.hashes(True), np.array([0]), np.array([len(part.data)]))[0])
    return {n: np.sort(np.array(hashes)) for n, hashes in by_length.items()}


def _begins_with(running: np.ndarray, starts: np.ndarray, ends: np.ndarray, stems: dict[int, np.ndarray]) -> np.ndarray:
    """Whether each word begins with one of the stems."""
    found = np.zeros(len(starts), bool)
    for n, hashes in stems.items():
        at = np.flatnonzero(ends - starts >= n)
        key = words.span_hash(running, starts[at], starts[at] + n)
        found[at[hashes[np.minimum(np.searchsorted(hashes, key), len(hashes) - 1)] == key]] = True
    return found


def _count(part: words.TextSlice, abusive: dict[int, np.ndarray]) -> np.ndarray:
    """One row of MEASURES for each text of the slice."""
    n = len(part)
    running = part.hashes(False)
    starts, ends = part.spans(words.WHITE_SPACE)
    text = part.owner(starts)
    is_word = ~words.WHITE_SPACE[part.data]

    # Words that stand in a window of three words found at least twice in their text.
    windows = words.ngram_hash(words.span_hash(running, starts, ends), 3)
    own = text[: len(windows)]
    whole = own == text[2:] if len(windows) else np.zeros(0, bool)
    keys = np.where(whole, words.mix(windows + own.astype(np.uint64)), 0)
    order = np.sort(keys[whole])
    again = np.unique(order[1:][order[1:] == order[:-1]])
    repeated = np.zeros(len(starts), bool)
    if len(again):
        found = np.flatnonzero(whole & (again[np.minimum(np.searchsorted(again, keys), len(again) - 1)] == keys))
        for k in range(3):
            repeated[found + k] = True

    # Lines with a word that equal an earlier line of their text.
    line_starts, line_ends = part.spans(_LINE_END)
    word_before = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[word_before], line_ends[word_before]
    of = part.owner(line_starts)
    lines = words.mix(words.span_hash(running, line_starts, line_ends) + of.astype(np.uint64))
    first = np.zeros(len(lines), bool)
    first[np.unique(lines, return_index=True)[1]] = True

    # Abusive words stand without the punctuation around them.
    plain = part.spans(words.NOT_ALPHANUMERIC)
    insult = _begins_with(part.hashes(True), *plain, abusive)

    per_text = lambda owners: np.bincount(owners, minlength=n)
    return np.stack([
        per_text(text), part.total(is_word & _FIRST_BYTES[part.data]), part.total(_SYMBOLS[part.data]),
        per_text(of[~first]), per_text(text[repeated]), per_text(of), part.total(_LETTERS[part.data]),
        part.total(_UPPER[part.data]), per_text(part.owner(plain[0][insult])),
    ], axis=1).astype(np.int64)


def measure(docs: DataFrame, text_column: str = "text", into: str = "measures", abusive: Sequence[str] = ABUSIVE_WORDS) -> DataFrame:
    """docs with one more column, a struct of MEASURES over the whole text.

    n_abusive counts the words that begin with one of `abusive`.
    A null text has no words and no lines.  All other columns pass unchanged.
    """
    session.workers_can_import(docs.sparkSession)
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))])
    position = docs.columns.index(text_column)
    stems = _stem_hashes(abusive)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, len(MEASURES)), np.int64)]
            found += [_count(part, stems) for part in words.text_slices(batch.column(position))]
            table = np.concatenate(found)
            struct = pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(len(MEASURES))], list(MEASURES))
            yield pa.RecordBatch.from_arrays([*batch.columns, struct], [*batch.schema.names, into])

    return docs.mapInArrow(counted, schema)


def failures(measures: str) -> Column:
    """The bitmask of failed rules, from the struct column that `measure` adds."""
    bits = [F.when(F.expr(_qualified(condition, measures)), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            for i, (_, condition) in enumerate(RULES)]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return mask


def _qualified(condition: str, measures: str) -> str:
    """The condition with each measure read from the struct column."""
    return " ".join(f"`{measures}`.{word}" if word in MEASURES else word for word in condition.split())


def ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", abusive: Sequence[str] = ABUSIVE_WORDS) -> DataFrame:
    """One row per row of docs: its id, every measure, and `failures`, the bits of the rules it fails."""
    plain = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counted = measure(plain, abusive=abusive).drop("text").withColumn("failures", failures("measures"))
    return counted.select(F.col("id").alias(id_column), "measures.*", "failures")


def kept(mask: Column, policy: str) -> Column:
    """Whether a policy keeps a text with these failures."""
    return mask.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablation(book: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: texts that fail it, and texts that only it rejects.

    Reads the ledger once and groups it by mask, of which there are at most
    2 ** len(RULES); the texts aren't needed.
    """
    mask = F.col("failures").bitwiseAND(F.lit(policy_mask(policy)).cast("long"))
    by_mask = book.groupBy(mask.alias("mask")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, (name, _) in enumerate(RULES) if name in POLICIES[policy]])
    each = by_mask.select("mask", "n", F.explode(rules).alias("r"))
    fails, alone = F.col("mask").bitwiseAND(F.col("r.bit")) != 0, F.col("mask") == F.col("r.bit")
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(fails, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("n_failed_alone"))


def keep_good(docs: DataFrame, policy: str = "2", text_column: str = "text", abusive: Sequence[str] = ABUSIVE_WORDS) -> DataFrame:
    """The rows of docs whose text the policy keeps, with all their columns and no others."""
    into = rows.free_name(docs, "measures")
    return measure(docs, text_column, into, abusive).where(kept(failures(into), policy)).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, failed rules and verdict for every document; labels teach what is abusive."""
    docs = rows.read_table(spark, folder, "documents")
    book = ledger(docs, abusive=[*ABUSIVE_WORDS, *abusive_stems(docs, rows.read_table(spark, folder, "labels"))])
    return book.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~kept(F.col("failures"), "base")).alias("base_failed"), kept(F.col("failures"), "2").alias("kept"),
        "failures", "n_lines", "n_letters", "n_upper", "n_abusive")
