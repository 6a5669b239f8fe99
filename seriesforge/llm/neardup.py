"""Near-duplicate texts by weighted Jaccard similarity of their five-word shingles.

BagMinHash signatures estimate the similarity of shingle multisets.  Each
shingle runs Poisson processes over its weight axis, cut into intervals that
double in length; a point counts if it lies below the shingle's weight.  The
earliest point in each signature place is then equal for two texts with exactly
their weighted Jaccard similarity as probability.

Texts that agree in a band of the signature are candidates, and the exact
multiset overlap decides.  Copies with the same words are one node from the
start.  In a large bucket every node is first compared with a leader, which
links most of a family.  What that leaves apart is compared in blocks, each pair
in one bucket only.  Signatures and the number of shingles that a text shares with
any other decide which texts can have a partner; only these are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge import session
from seriesforge.llm import rows, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 4
PLACES = BANDS * BAND_ROWS
#: In buckets of up to so many nodes all are compared with all; in larger ones, with a leader first.
SMALL_BUCKET = 8
#: Low bits of a bucket's key that hold the number of its band.
BAND_BITS = 5
#: Pairs whose signatures agree in fewer places aren't compared exactly.  At a
#: similarity of 0.8, fewer than one pair in 1,000,000 falls below.
LEAST_AGREEING = 44
#: Nodes of a large bucket that are compared at once with as many others, and bytes of their texts.
BLOCK_NODES, BLOCK_BYTES = 256, 1 << 22
#: Shingles whose counts are multiplied at once.
SHINGLES_AT_ONCE = 1 << 13


def shingles(part: words.TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every shingle of a slice, repeated as often as it occurs.

    A text of one to four words is one shingle; a text without words has none.
    """
    starts, ends = part.spans(words.WHITE_SPACE)
    hashes, text = words.span_hash(part.hashes(True), starts, ends), part.owner(starts)
    found = words.ngram_hash(hashes, SHINGLE_WORDS)
    whole = text[: len(found)] == text[SHINGLE_WORDS - 1 :][: len(found)]
    count = np.bincount(text, minlength=len(part))
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    first = np.searchsorted(text, short)
    alone = np.array([reduce(lambda a, b: words.mix(a + b), hashes[i : i + count[t]], np.zeros(1, np.uint64))[0]
                      for i, t in zip(first, short)], np.uint64)
    return np.r_[found[whole], alone], np.r_[text[: len(found)][whole], short]


def multiset(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their number; most occur once."""
    keys = words.mix(hashes + words.mix(text.astype(np.uint64)))
    order = np.sort(keys)
    again = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(again):
        return hashes, text, np.ones(len(hashes))
    repeated = again[np.minimum(np.searchsorted(again, keys), len(again) - 1)] == keys
    _, at, count = np.unique(keys[repeated], return_index=True, return_counts=True)
    return (np.r_[hashes[~repeated], hashes[repeated][at]], np.r_[text[~repeated], text[repeated][at]],
            np.r_[np.ones((~repeated).sum()), count])


def signatures(hashes: np.ndarray, text: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """BagMinHash signatures of n weighted sets, each of PLACES 32-bit values.

    A shingle of weight w runs a Poisson process on each of the intervals
    [0, 1), [1, 2), [2, 4), ... that begin below w, at the rate of its length.
    Points up to a time limit are made; it doubles for texts with places left.
    """
    best = np.full((n, PLACES), np.inf)
    total = np.bincount(text, weight, minlength=n)
    filled = total == 0
    limit = PLACES * (np.log(PLACES) + 3) / np.maximum(total, 1)
    flat = best.reshape(-1)

    lows = [0.0, *(2.0 ** k for k in range(int(np.log2(max(weight.max(initial=1), 1))) + 1))]
    parts = [(words.mix(hashes[on] + np.uint64(k * 0xD6E8FEB86659FD93 % (1 << 64))), text[on], weight[on], np.full(on.sum(), low))
             for k, low in enumerate(lows) if (on := weight > low).any()]
    if not parts:
        return np.zeros((n, PLACES), np.uint32)
    state, text, weight, low = (np.concatenate(x) for x in zip(*parts))
    uniform = lambda x: ((x >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52
    rate = np.maximum(low, 1)
    time = -np.log(uniform(state)) / rate
    while True:
        active = np.flatnonzero(time <= limit[text])
        while len(active):
            s, t, r = words.mix(state[active] + np.uint64(0x9E3779B97F4A7C15)), text[active], rate[active]
            point = words.mix(s)
            below = low[active] + uniform(point) * r < weight[active]
            np.minimum.at(flat, (t * PLACES + (point % np.uint64(PLACES)).astype(np.int64))[below], time[active][below])
            time[active] += -np.log(uniform(s)) / r
            state[active] = s
            active = active[time[active] <= limit[t]]
        filled |= np.isfinite(best).all(axis=1)
        if filled.all():
            break
        limit[~filled] *= 2
        left = ~filled[text]
        state, text, weight, low, rate, time = (x[left] for x in (state, text, weight, low, rate, time))
    return np.where(np.isfinite(best), best, 0).astype(np.float32).view(np.uint32)


def text_node(text_column: str) -> Column:
    """What names a text in the graph of links: a digest, so equal texts are one node."""
    return F.unhex(F.md5(F.col(text_column)))


def sketches(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(doc_id, node, signature) of every row of docs; signature is null for a text without words."""
    session.workers_can_import(docs.sparkSession)
    plain = docs.select(F.col(id_column).alias("doc_id"), text_node(text_column).alias("node"), F.col(text_column).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = []
            for part in words.text_slices(batch.column(2)):
                hashes, text, weight = multiset(*shingles(part))
                has = np.bincount(text, minlength=len(part)) > 0
                signs += [x.tobytes() if h else None for x, h in zip(signatures(hashes, text, weight, len(part)), has)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(signs, pa.binary())],
                                             ["doc_id", "node", "signature"])

    return plain.mapInArrow(sketch, f"doc_id {plain.schema['doc_id'].dataType.simpleString()}, node binary, signature binary")


def overlap(a: str, b: str) -> float:
    """Exact weighted Jaccard similarity of two texts' shingle multisets."""
    (x, n), (y, m) = (np.unique(shingles(next(words.text_slices(pa.array([t], pa.large_string()))))[0], return_counts=True) for t in (a, b))
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    common = np.minimum(n[i], m[j]).sum()
    return common / max(n.sum() + m.sum() - common, 1)


def _bands(nodes: DataFrame) -> DataFrame:
    """(key, node) for each band of each signature; equal keys are a bucket."""
    keys = [F.shiftleft(F.xxhash64(F.lit(i), F.substring("signature", i * 4 * BAND_ROWS + 1, 4 * BAND_ROWS)), BAND_BITS) + i for i in range(BANDS)]
    return nodes.select(F.explode(F.array(*keys)).alias("key"), "node")


def _labelled(nodes: DataFrame, labels: DataFrame | None) -> DataFrame:
    """nodes with their present component, which is the node itself where nothing is linked."""
    if labels is None:
        return nodes.withColumn("component", F.col("node"))
    return nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _led(bands: DataFrame, buckets: DataFrame) -> DataFrame:
    """Pairs of a large bucket's leader with every other node of it."""
    large = buckets.where(F.col("size") > SMALL_BUCKET)
    return bands.join(large, "key").where("node != leader").select(F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b"))


def _all_pairs(bands: DataFrame, buckets: DataFrame) -> DataFrame:
    """Each pair of nodes in the small buckets."""
    small = bands.join(buckets.where(F.col("size") <= SMALL_BUCKET).select("key"), "key")
    return (small.groupBy("key").agg(F.sort_array(F.collect_set("node")).alias("nodes")).select("nodes", F.posexplode("nodes").alias("i", "a"))
            .select("a", F.explode(F.slice("nodes", F.col("i") + 2, SMALL_BUCKET)).alias("b")))


def _verified(pairs: DataFrame, signed: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose exact similarity reaches SIMILARITY."""
    agreeing = F.aggregate(F.sequence(F.lit(0), F.lit(PLACES - 1)), F.lit(0), lambda n, i: n + (
        F.substring(F.col("sa"), i * 4 + 1, F.lit(4)) == F.substring(F.col("sb"), i * 4 + 1, F.lit(4))).cast("int"))
    likely = (pairs.distinct().join(signed.toDF("a", "sa"), "a").join(signed.toDF("b", "sb"), "b")
              .where(agreeing >= LEAST_AGREEING).select("a", "b"))
    both = likely.join(texts.toDF("a", "ta"), "a").join(texts.toDF("b", "tb"), "b").select("a", "b", "ta", "tb")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [overlap(a.as_py(), b.as_py()) >= SIMILARITY for a, b in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(alike, pa.bool_()))

    return both.mapInArrow(compare, "a binary, b binary")


def _block_pairs(members: DataFrame) -> DataFrame:
    """members (key, node, component, share, data) once for each pair of blocks of their bucket.

    share is the part of a block that a node fills.  A component that fills a
    block gets blocks of its own, which aren't paired with each other, as their
    nodes are linked already.  `second` tells the two blocks of a pair apart.
    """
    filled = members.groupBy("key", "component").agg(F.sum("share").alias("filled"))
    rest = filled.groupBy("key").agg(F.sum(F.when(F.col("filled") < 1, F.col("filled")).otherwise(0)).alias("rest"))
    block = lambda whole, of, filled: F.struct(whole.alias("whole"), F.pmod(F.xxhash64(of), F.greatest(F.ceil(filled), F.lit(1))).alias("part"))
    dealt = (members.join(filled, ["key", "component"]).join(rest, "key")
             .withColumn("block", F.when(F.col("filled") < 1, block(F.lit(b""), "component", F.col("rest")))
                         .otherwise(block(F.col("component"), "node", F.col("filled")))))
    blocks = dealt.groupBy("key").agg(F.collect_set("block").alias("blocks"))
    others = F.filter("blocks", lambda b: (b["whole"] != F.col("block.whole")) | (b["whole"] == F.lit(b"")))
    return (dealt.join(blocks, "key").withColumn("other", F.explode(others))
            .select("key", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
                    (F.col("block") > F.col("other")).alias("second"), "node", "component", "data"))


def _sides(block_pair: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the first and of the second block, which are the same for a block with itself, and a number for each row's component."""
    second = block_pair.column("second").to_numpy()
    one, two = np.flatnonzero(~second), np.flatnonzero(second)
    component = block_pair.column("component").combine_chunks().dictionary_encode()
    component = component.combine_chunks() if isinstance(component, pa.ChunkedArray) else component
    same = block_pair.column("one")[0] == block_pair.column("two")[0]
    return one, one if same else two, component.indices.to_numpy()


def _with_partner(block_pair: pa.Table) -> pa.Table:
    """(key, node) of the nodes that may be alike with a node from another component.

    A pair counts only in the first band that both agree in, as it is compared
    there.  Two texts can't have more shingles in common than either shares
    with any other text, which bounds their similarity.
    """
    one, two, component = _sides(block_pair)
    data = block_pair.column("data").combine_chunks()
    signs = np.frombuffer(b"".join(data.field("signature").to_pylist()), np.uint32).reshape(-1, PLACES).T.copy()
    agreeing = np.zeros((len(one), len(two)), np.uint8)
    first = np.full(agreeing.shape, BANDS, np.uint8)
    for band in range(BANDS):
        places = [place[one][:, None] == place[two] for place in signs[band * BAND_ROWS : (band + 1) * BAND_ROWS]]
        agreeing += np.sum(places, axis=0, dtype=np.uint8)
        np.minimum(first, np.where(np.all(places, axis=0), band, BANDS), out=first, casting="unsafe")
    size, shared = (data.field(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in ("size", "shared"))
    common = np.minimum(shared[one][:, None], shared[two])
    possible = common >= (SIMILARITY - 1e-9) * (size[one][:, None] + size[two] - common)
    own = first == block_pair.column("key")[0].as_py() & ((1 << BAND_BITS) - 1)
    near = own & possible & (agreeing >= LEAST_AGREEING) & (component[one][:, None] != component[two])
    return block_pair.select(["key", "node"]).take(np.union1d(one[near.any(axis=1)], two[near.any(axis=0)]))


def elements(hashes: np.ndarray, text: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The k-th occurrence of a shingle in a text as an element of its own, so plain sets overlap as the multisets do."""
    times = weight.astype(np.int64)
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    found = np.repeat(hashes, times)
    found[nth > 0] = words.mix(found[nth > 0] + nth[nth > 0].astype(np.uint64))
    return found, np.repeat(text, times)


def shared_sizes(texts: DataFrame) -> DataFrame:
    """(node, size, shared): a text's shingles, and how many of them any other of the texts has too."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.text_slices(batch.column(1)):
                found, text = elements(*multiset(*shingles(part)))
                order = np.argsort(text, kind="stable")
                ends = np.r_[0, np.searchsorted(text[order], np.arange(len(part)), side="right")].astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)), pa.ListArray.from_arrays(ends, found[order].view(np.int64))],
                                                 ["node", "elements"])

    listed = texts.select("node", "text").mapInArrow(split, "node binary, elements array<long>")
    listed = rows.stored(listed, "text-shingles")
    alone = (listed.select("node", F.explode("elements").alias("element")).groupBy("element").agg(F.count("*").alias("n"), F.min("node").alias("node"))
             .where("n = 1").groupBy("node").agg(F.count("*").alias("alone")))
    return listed.select("node", F.size("elements").alias("size")).join(alone, "node", "left").select(
        "node", "size", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("shared"))


def common_shingles(hashes: np.ndarray, text: np.ndarray, weight: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Size of the multiset overlap of each text in `one` with each in `two`."""
    found, text = elements(hashes, text, weight)
    _, element, count = np.unique(found, return_inverse=True, return_counts=True)
    shared = count[element] > 1
    element, text = np.unique(element[shared], return_inverse=True)[1], text[shared]
    order = np.argsort(element, kind="stable")
    element, text = element[order], text[order]
    common = np.zeros((len(one), len(two)), np.float32)
    n = max(one.max(initial=0), two.max(initial=0), text.max(initial=0)) + 1
    for first in range(0, int(element.max(initial=-1)) + 1, SHINGLES_AT_ONCE):
        lo, hi = np.searchsorted(element, [first, first + SHINGLES_AT_ONCE])
        has = np.zeros((n, element[hi - 1] - first + 1), np.float32)
        has[text[lo:hi], element[lo:hi] - first] = 1
        common += has[one] @ has[two].T
    return common


def _alike(block_pair: pa.Table) -> pa.Table:
    """Links (a, b) between components: one for each two components that hold texts with at least SIMILARITY."""
    one, two, component = _sides(block_pair)
    sets, first = [], 0
    for part in words.text_slices(block_pair.column("data")):
        hashes, text, weight = multiset(*shingles(part))
        sets.append((hashes, text + first, weight))
        first += len(part)
    hashes, text, weight = (np.concatenate(x) for x in zip(*sets))
    total = np.bincount(text, weight, minlength=first)
    common = common_shingles(hashes, text, weight, one, two).astype(np.float64)
    alike = common / np.maximum(total[one][:, None] + total[two] - common, 1) >= SIMILARITY
    i, j = np.nonzero(alike & (component[one][:, None] != component[two]))
    a, b = one[i], two[j]
    low, high = np.minimum(component[a], component[b]), np.maximum(component[a], component[b])
    _, once = np.unique(low.astype(np.int64) * first + high, return_index=True)
    node = block_pair.column("node")
    return pa.table({"a": node.take(a[once]), "b": node.take(b[once])})


def _left_apart(bands: DataFrame, labels: DataFrame, signed: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between nodes of large buckets that no leader has linked, found by comparing all such nodes.

    The work grows with the square of what is apart in a bucket, but no pair of
    texts is ever a row: a task compares two blocks.
    """
    labelled = _labelled(bands, labels)
    mixed = labelled.groupBy("key").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
    apart = rows.stored(labelled.join(mixed.where((F.col("low") < F.col("high")) & (F.col("size") > SMALL_BUCKET)).select("key"), "key"), "left-apart")
    known = signed.join(shared_sizes(texts.join(apart.select("node"), "node", "left_semi")), "node")
    # A text that shares too few of its shingles with all others together has no partner.
    known = known.where(F.col("shared") >= (SIMILARITY - 1e-9) * F.col("size")).select("node", F.struct("signature", "size", "shared").alias("data"))
    likely = _block_pairs(apart.join(known, "node").withColumn("share", F.lit(1 / BLOCK_NODES))).groupBy("key", "one", "two").applyInArrow(_with_partner, "key long, node binary")
    likely = rows.stored(likely.distinct(), "likely-partners")
    share = F.greatest(F.lit(1 / BLOCK_NODES), F.octet_length("data") / BLOCK_BYTES)
    near = apart.join(likely, ["key", "node"]).join(texts.withColumnRenamed("text", "data"), "node").withColumn("share", share)
    return _block_pairs(near).groupBy("key", "one", "two").applyInArrow(_alike, "a binary, b binary")


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; component is the smallest node that links lead to.

    Each round takes the smallest label among the neighbours and then that
    label's own label, so the rounds grow with the logarithm of the longest chain.
    """
    both = rows.stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = rows.stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("component")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = (both.join(labels.toDF("b", "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        hooked = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        jumped = (hooked.join(labels.toDF("new", "further"), "new", "left")
                  .select("node", "old", F.least("new", "further").alias("component")))
        after = rows.stored(jumped, "labels")
        labels = after.select("node", "component")
        if after.where("old != component").isEmpty():
            return labels


def duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (doc_id, class_id, class_size) for every row of docs.

    Documents share a class if a chain of similarities of 0.8 or more leads
    from one to the other.  class_id is the smallest doc_id of the class.  Null
    and empty texts have no shingles: each such document is its own class, as
    is every document without a near copy.
    """
    drawn = rows.stored(sketches(docs, id_column, text_column), "signatures")
    nodes = drawn.where("signature is not null").groupBy("node").agg(F.first("signature").alias("signature"))
    bands = rows.stored(_bands(nodes), "bands")
    leader = F.min(F.struct(F.xxhash64("node").alias("a"), "node"))
    buckets = rows.stored(bands.groupBy("key").agg(F.count("*").alias("size"), leader.alias("leader")).where("size > 1").select("key", "size", "leader.node").toDF(
        "key", "size", "leader"), "buckets")
    bands = rows.stored(bands.join(buckets.select("key"), "key"), "shared-bands")
    shared = bands.select("node").distinct()
    signed = rows.stored(nodes.join(shared, "node").select("node", "signature"), "shared-signatures")
    texts = docs.select(text_node(text_column).alias("node"), F.col(text_column).alias("text")).join(shared, "node", "left_semi")
    texts = rows.stored(texts.groupBy("node").agg(F.first("text").alias("text")), "shared-texts")
    links = rows.stored(_verified(_led(bands, buckets).union(_all_pairs(bands, buckets)), signed, texts), "links")
    labels = components(links)
    more = rows.stored(_left_apart(bands, labels, signed, texts), "links")
    if not more.isEmpty():
        labels = components(links.union(more))
    member = rows.stored(_labelled(drawn.select("doc_id", F.when(F.col("signature").isNotNull(), F.col("node")).alias("node")), labels), "members")
    classes = member.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return member.join(classes, "component", "left").select(
        "doc_id", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"))


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """docs with one row of each class of near-duplicates, the one with the smallest id.

    All columns stay.  Texts without words are all kept, as nothing says that they are alike.
    """
    key, nth = rows.free_name(docs, "row_key"), rows.free_name(docs, "copies")
    keyed = docs.withColumn(key, rows.row_key(id_column, text_column))
    ranked = keyed.withColumn(nth, F.struct(F.col(id_column), F.col(key)))
    classes = duplicate_classes(ranked, nth, text_column)
    first = rows.stored(classes.where("doc_id = class_id").groupBy(F.col(f"doc_id.{key}").alias(key)).agg(
        F.count("*").alias(nth), F.max(F.col("class_size")).alias("size")), "survivors")
    kept = keyed.join(first, key)
    wordless = ~F.col(text_column).rlike(r"[^ \t-\r]") | F.col(text_column).isNull()
    once = kept.where((F.col(nth) == 1) | wordless)
    again = kept.where((F.col(nth) > 1) & ~wordless).dropDuplicates([key])
    return once.unionByName(again).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near-duplicates."""
    return duplicate_classes(rows.read_table(spark, folder, "documents"))
