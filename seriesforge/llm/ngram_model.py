"""A smoothed bigram model scored as a backoff automaton, for corpora of any size.

The model never has to fit into one task.  Texts are dealt into blocks; each
block sends its distinct n-grams with their counts to the parts of the model
that own them, and gets the counts of the whole corpus back.  With these it builds
the automaton that its own texts can reach: a state for each word, arcs for the
bigrams seen in training, and a failure arc to the root, where every word has an
arc.  One walk from left to right then adds up the log-probabilities.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge import session
from seriesforge.llm import rows, words

#: Text in a block, in bytes.
BLOCK_BYTES = 4 << 20
#: Weight of the unigram distribution in each bigram distribution, in observations.
PRIOR = 8.0

_END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text
_BEGIN = np.uint64(0x14057B7EF767814F)  # state before the first word


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted 64-bit values as byte planes of their differences, which compress well."""
    steps = np.diff(values, prepend=np.zeros(1, values.dtype)).astype("<u8")
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def pack(values: np.ndarray) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").reshape(-1)


@dataclass
class Tokens:
    """The tokens of a block, each text closed by an end token, and the n-grams that end in them."""

    text: np.ndarray
    word: np.ndarray
    state: np.ndarray  # the word before, or the begin of the text
    bigram: np.ndarray


def tokens(column: pa.Array) -> Tokens:
    """Words of whole texts, lower-cased in ASCII, with an end token after each text."""
    word, text = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in words.text_slices(column):
        starts, ends = part.spans(words.WHITE_SPACE)
        of = part.owner(starts)
        at = np.searchsorted(of, np.arange(len(part)), side="right")
        word.append(np.insert(words.span_hash(part.hashes(True), starts, ends), at, _END))
        text.append(np.insert(of, at, np.arange(len(part))) + part.first)
    word, text = np.concatenate(word), np.concatenate(text)
    state = np.roll(word, 1)
    state[np.r_[True, text[1:] != text[:-1]][: len(state)]] = _BEGIN
    return Tokens(text, word, state, words.mix(words.mix(state) + word))


def _distinct(keys: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and how many of the counted ones equal each."""
    distinct = np.unique(keys)
    found = np.unique(keys[counted], return_counts=True)
    count = np.zeros(len(distinct), np.uint64)
    count[np.searchsorted(distinct, found[0])] = found[1]
    return distinct, count


def _bounds(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each part's keys begin in the sorted keys; parts own equal ranges of the hashes."""
    edges = np.array([(p << 64) // parts for p in range(1, parts)], np.uint64)
    return np.r_[0, np.searchsorted(keys, edges), len(keys)]


def _requests(parts: int) -> Callable[[pa.Table], pa.Table]:
    def ask(group: pa.Table) -> pa.Table:
        """The block's n-grams for each part, with the counts of its training texts."""
        block = tokens(group.column("text"))
        trained = group.column("trained").to_numpy()[block.text]
        out = []
        for order, keys in ((1, block.word), (2, block.bigram)):
            keys, count = _distinct(keys, trained)
            at = _bounds(keys, parts)
            out += [(p, order, pack_sorted(keys[a:b]), pack(count[a:b])) for p, (a, b) in enumerate(zip(at, at[1:])) if a < b]
        columns = list(zip(*out))
        return pa.table({
            "block": pa.array([group.column("block")[0].as_py()] * len(out), pa.int64()), "part": pa.array(columns[0], pa.int64()),
            "order": pa.array(columns[1], pa.int32()), "keys": pa.array(columns[2], pa.binary()), "counts": pa.array(columns[3], pa.binary())})

    return ask


def _merge(group: pa.Table) -> pa.Table:
    """Counts of the whole corpus for every request to one part; block -1 holds the part's totals."""
    asked = [unpack_sorted(x.as_py()) for x in group.column("keys")]
    keys = np.concatenate(asked)
    counts = np.concatenate([unpack(x.as_py()) for x in group.column("counts")])
    order = np.argsort(keys, kind="stable")
    new = np.r_[True, np.diff(keys[order]) != 0]
    distinct, total = keys[order][new], np.add.reduceat(counts[order], np.flatnonzero(new))
    answers = [pack(total[np.searchsorted(distinct, k)]) for k in asked]
    n = len(asked)
    part, kind = group.column("part")[0].as_py(), group.column("order")[0].as_py()
    return pa.table({
        "block": pa.array([*group.column("block").to_pylist(), -1], pa.int64()), "part": pa.array([part] * (n + 1), pa.int64()),
        "order": pa.array([kind] * (n + 1), pa.int32()), "counts": pa.array([*answers, None], pa.binary()),
        "tokens": pa.array([None] * n + [int(total.sum())], pa.int64()), "types": pa.array([None] * n + [int((total > 0).sum())], pa.int64())})


@dataclass
class Automaton:
    """What a block's texts reach of the model: for each token the arc that it takes.

    `arc` is the count of the bigram arc that leads from the present state (0:
    there is none, so the failure arc is followed), `state` the count of the
    state and `root` that of the word's arc at the root.
    """

    arc: np.ndarray
    state: np.ndarray
    root: np.ndarray
    tokens: int
    types: int

    def base(self) -> np.ndarray:
        """log10 probability of each token at the root; unseen words share one count."""
        return np.log10((self.root + 1) / (self.tokens + self.types + 1))

    def walk(self) -> np.ndarray:
        """log10 probability of each token, taken from left to right."""
        root = self.base()
        failure = np.log10(PRIOR / (self.state + PRIOR))
        arc = np.log10((self.arc + PRIOR * 10**root) / (self.state + PRIOR))
        return np.where(self.arc > 0, arc, failure + root)


def _scorer(n_tokens: int, n_types: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block, n = tokens(texts.column("text")), len(texts)
        answers = answers.sort_by([("order", "ascending"), ("part", "ascending")])
        order = answers.column("order").to_numpy()
        counts = []
        for kind in (1, 2):
            found = answers.filter(pa.array(order == kind)).column("counts")
            counts.append(np.concatenate([unpack(x.as_py()) for x in found]).astype(np.float64))
        distinct, at = np.unique(block.word, return_inverse=True)
        word = counts[0][at]
        first = block.state == _BEGIN
        # A state is left as often as its word was read; the begin of a text as often as the end.
        state = np.where(first, counts[0][np.searchsorted(distinct, _END)], np.roll(word, 1))
        arc = counts[1][np.unique(block.bigram, return_inverse=True)[1]]
        automaton = Automaton(arc, state, word, n_tokens, n_types)
        add = lambda values: np.bincount(block.text, values, minlength=n)
        return pa.table({
            "doc_id": texts.column("doc_id"), "held_out": pa.array(~texts.column("trained").to_numpy()),
            "n_tokens": pa.array(add(None).astype(np.int64)), "n_known": pa.array(add(word > 0).astype(np.int64)),
            "train_tokens": pa.array(np.full(n, n_tokens, np.int64)),
            "base_score": pa.array(add(automaton.base())), "score": pa.array(add(automaton.walk()))})

    return score


def score_texts(docs: DataFrame, trained: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Train on the rows where `trained` holds and score every row.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (unigrams) and score (the automaton), both log10
    probabilities of the whole text with its end.  A null text counts as empty
    and has one token, its end.  Where `trained` is null, a row is held out.
    """
    session.workers_can_import(docs.sparkSession)
    n_blocks = max(1, -(-rows.total_bytes(docs, text_column) // BLOCK_BYTES))
    blocks = docs.select(
        F.col(id_column).alias("doc_id"), F.coalesce(trained, F.lit(False)).alias("trained"), F.col(text_column).alias("text"),
        F.pmod(F.xxhash64(F.col(id_column), F.col(text_column)), F.lit(n_blocks)).alias("block"))
    asked = blocks.groupBy("block").applyInArrow(_requests(n_blocks), "block long, part long, order int, keys binary, counts binary")
    answers = rows.stored(asked.groupBy("part", "order").applyInArrow(
        _merge, "block long, part long, order int, counts binary, tokens long, types long"), "ngram-counts")
    totals = answers.where("block = -1 and order = 1").agg(F.sum("tokens"), F.sum("types")).first()
    kind = blocks.schema["doc_id"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(answers.where("block >= 0").select("block", "part", "order", "counts").groupBy("block")).applyInArrow(
        _scorer(totals[0] or 0, totals[1] or 0),
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability; the model learns from six of seven documents, chosen by their ids."""
    trained = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return score_texts(rows.read_table(spark, folder, "documents"), trained)
