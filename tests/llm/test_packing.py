"""Packing against direct tokenisation, and the plan against its lower bound."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seriesforge.llm import packing

# Made-up texts with characters that tokenizers treat in special ways.
TEXTS = [None, "", " ", "It's 42 o'clock", "Ünïcode é 漢字　x", "a\x0bb\x0cc\x1cd\x85e f", "<|endoftext|> said <|startoftext|>", "<|ENDOFTEXT|> Said. SO, é. x.. 3. I'm. it's, .", "A.B. c,d, E?. <|",
         "ΣΑΣ ΣΑΣ. \U0001f600\U0001f600", "\x00 ﻿ zero​width", "word " * 9000, "don't.we'll,they've\tI'm\r\nso"]


def test_pieces_equal_direct_tokenisation(spark):
    docs = spark.createDataFrame([(i % 9, t) for i, t in enumerate(TEXTS * 2)], "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    wanted = []
    for row in docs.collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[at : at + 4096], "<u4")
            wanted.append((row["doc_id"], piece, at, len(part), zlib.crc32(part.tobytes())))
    found = packing.pack_documents(docs).collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(wanted)
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def one_by_one(lengths: list[int], capacity: int) -> int:
    """Sequences that best-fit needs when it places the pieces singly, longest first."""
    rooms: list[int] = []
    for w in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= w]
        room = min(fits) if fits else capacity
        if fits:
            rooms.remove(room)
        rooms.append(room - w)
    return len(rooms)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_plan_places_every_piece_once_and_wastes_little(lengths):
    count = np.bincount(np.array(lengths, int), minlength=31)
    places = packing.plan_sequences(count, 30)
    used, taken = defaultdict(list), 0
    for w in range(1, 31):
        own = places[places[:, 0] == w]
        for i in range(count[w]):
            row = own[np.searchsorted(own[:, 1], i, side="right") - 1]
            nth = i - row[1]
            used[row[3] + nth // row[2]].append((row[4] + nth % row[2] * w, w))
    for items in used.values():
        end = 0
        for offset, w in sorted(items):
            assert offset == end
            end += w
            taken += 1
        assert end <= 30
    assert taken == len(lengths)
    assert len(used) <= one_by_one(lengths, 30) + 1


def test_dominance_fixes_exact_fits():
    count = np.bincount([7, 3, 6, 6, 2, 2], minlength=11)
    fixed = packing.fix_dominant(count, 10)
    assert (1, ((7, 1), (3, 1))) in fixed
