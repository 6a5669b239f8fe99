"""Packing tokenised documents into as few fixed-length training sequences as possible.

Only the lengths of the pieces matter for the packing, and there are at most
`capacity` of them.  So Spark tokenises and counts pieces by length, the
packing is worked out on that small histogram, and Spark then hands every piece
its place by its number among the pieces of its length.  The histogram doesn't
grow with the corpus.

The packing first applies Martello and Toth's dominance criterion: a small set
of pieces is fixed for good when no other content of that sequence could be
better.  What is left is packed best-fit, longest pieces first.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seriesforge import session
from seriesforge.llm import rows

CAPACITY = 4096
END_OF_DOCUMENT = 1
#: Distinct words whose ids a worker remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000

Contents = tuple[tuple[int, int], ...]  # (length, copies) in the order they stand


class WordIds(dict):
    """The ids of each white-space separated word, as little-endian unsigned 32-bit bytes.

    The tokenizer never joins characters across white space, so the ids of a
    text are those of its words in order.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if word[-1:] in (b".", b",") and word[-2:-1].isalpha():  # a mark after a letter is a token of its own
            found = self[word[:-1]] + self[word[-1:]]
        else:
            found = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = found
        return found

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole text; case doesn't matter but in the names of special tokens."""
        return b"".join(map(self.__getitem__, (text if b"<|" in text else text.lower()).split()))


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """One memory of words for all tasks that a Python worker runs."""
    return WordIds(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise whole texts and cut those longer than the capacity.

    One row per piece: id, piece, start, length, ids_crc32, and `part` and
    `nth`, which number the pieces of one length within one task.  A null text
    counts as empty; an empty text is one piece, its end-of-document id.
    """
    session.workers_can_import(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    plain = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    size, end = 4 * capacity, np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(definition.value)
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            owner, out = [], []
            for row, text in enumerate(batch.column(1).cast(pa.large_binary())):
                ids = ids_of.encode(text.as_py() or b"") + end
                for piece, at in enumerate(range(0, len(ids), size)):
                    length = min(size, len(ids) - at) // 4
                    owner.append(row)
                    out.append((piece, at // 4, length, zlib.crc32(ids[at : at + size]), part, seen[length]))
                    seen[length] += 1
            table = np.array(out, np.int64).reshape(-1, 6)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(table[:, 0].astype(np.int32)),
                 *[pa.array(table[:, i]) for i in range(1, 6)]],
                ["id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    kind = plain.schema["id"].dataType.simpleString()
    return plain.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long, part long, nth long")


def _best_pair(count: np.ndarray, room: int) -> int:
    """The largest total of two pieces that fits in the room, 0 if none does."""
    best, lengths = 0, np.flatnonzero(count[: room + 1])
    for a in lengths:
        partners = lengths[(lengths >= a) & (lengths <= room - a)]
        partners = partners[(partners > a) | (count[partners] > 1)]
        best = max(best, int(a + partners[-1]) if len(partners) else 0)
    return best


def fix_dominant(count: np.ndarray, capacity: int) -> list[tuple[int, Contents]]:
    """Take out the pieces whose sequence can be settled for good; returns (sequences, contents).

    With a piece of length w, the largest other piece k that fits dominates all
    else if it fills the rest exactly, if no two pieces fit in the rest, or if
    no three do and no two hold more than k.  The criterion is applied to all
    pieces of a length at once, as taking pieces away never breaks it.
    """
    fixed: list[tuple[int, Contents]] = []
    for w in range(capacity, 0, -1):
        while count[w]:
            room = capacity - w
            count[w] -= 1
            fits = np.flatnonzero(count[: room + 1])
            small = np.repeat(fits[:3], np.minimum(count[fits[:3]], 3))[:3]
            count[w] += 1
            if not len(fits):
                fixed.append((int(count[w]), ((w, 1),)))
                count[w] = 0
                continue
            k = int(fits[-1])
            if not (k == room or len(small) < 2 or small[:2].sum() > room
                    or ((len(small) < 3 or small.sum() > room) and _best_pair(count, room) <= k)):
                break
            n = int(count[w] // 2 if k == w else min(count[w], count[k]))
            fixed.append((n, ((w, 2),) if k == w else ((w, 1), (k, 1))))
            count[w] -= n
            count[k] -= n
    return fixed


def best_fit(count: np.ndarray, capacity: int) -> list[tuple[int, Contents]]:
    """Pack the counted pieces, longest first, each into the fullest sequence that has room.

    Sequences with the same contents are handled together.
    """
    by_room: dict[int, list[tuple[int, Contents]]] = defaultdict(list)
    open_rooms = np.zeros(capacity + 1, bool)

    def put(n: int, contents: Contents, room: int) -> None:
        if n:
            by_room[room].append((n, contents))
            open_rooms[room] = True

    for w in np.flatnonzero(count)[::-1].tolist():
        left = int(count[w])
        while left:
            wide = int(np.argmax(open_rooms[w:])) + w
            if open_rooms[wide]:
                n, contents = by_room[wide].pop()
                open_rooms[wide] = bool(by_room[wide])
            else:
                wide, contents = capacity, ()
                n = -(-left // (capacity // w))
            each = wide // w
            full = min(n, left // each)
            put(full, (*contents, (w, each)), wide - each * w)
            left -= full * each
            if full < n and left:
                put(1, (*contents, (w, left)), wide - left * w)
                full, left = full + 1, 0
            if contents:
                put(n - full, contents, wide)
    return [group for groups in by_room.values() for group in groups]


def plan_sequences(count: np.ndarray, capacity: int) -> np.ndarray:
    """Where the pieces of each length go.

    count[w] is the number of pieces of length w.  Each row of the result is
    (length, first, copies, sequence, offset): from number `first` on, pieces
    of that length go `copies` to a sequence, side by side from the offset.
    """
    count = count.copy()
    groups = fix_dominant(count, capacity) + best_fit(count, capacity)
    places, sequence, first = [], 0, defaultdict(int)
    for n, contents in groups:
        offset = 0
        for w, copies in contents:
            places.append((w, first[w], copies, sequence, offset))
            first[w] += n * copies
            offset += w * copies
        sequence += n
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every stored piece of `token_pieces` its sequence_id and offset."""
    by_part = rows.stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-lengths")
    count = np.zeros(capacity + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `capacity` rows
        count[row["length"]] = row["n"]
    places = pieces.sparkSession.sparkContext.broadcast(plan_sequences(count, capacity))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before.hint("merge"), ["part", "length"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        begins = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, number = (batch.column(i).to_numpy() for i in (3, 5))
            at = np.searchsorted(begins, (length << 48) + number, side="right") - 1
            _, first, copies, sequence, offset = table[at].T
            nth = number - first
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + nth // copies), pa.array(offset + nth % copies * length)],
                ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    kind = pieces.schema["id"].dataType.simpleString()
    return numbered.mapInArrow(place, f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise documents and pack them into sequences; one row per piece with its place.

    The tokenizer defaults to word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = rows.stored(token_pieces(docs, tokenizer_file, capacity), "pieces")
    return pack(pieces, capacity).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, tokenised and packed into sequences of at most 4096 tokens."""
    return pack_documents(rows.read_table(spark, folder, "documents"))
