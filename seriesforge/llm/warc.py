"""Writing records to WARC archives in a layout that depends only on the records.

Records are cut into shards by ranges of a hash of their ids and sorted within
them, so shards are even and the same on every run.  A shard is written as
gzipped archives that roll at a compressed size.  Tasks write under temporary
names; only files of successful tasks are renamed and listed in the manifest,
which is written last.  Readers open what the manifest lists.

Of records with equal payloads one holds it and the others refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge import session
from seriesforge.llm import rows

#: An archive is closed once it has so many compressed bytes.
ARCHIVE_BYTES = 64 << 20
#: Payload bytes of a shard, which one task sorts and writes.
SHARD_BYTES = 64 << 20
#: Records are read back in batches of about so many bytes.
BATCH_BYTES = 16 << 20
SOFTWARE = "seriesforge"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

FILES = "shard long, number int, temporary string, name string, n_records long, n_bytes long, sha1 string"
RECORDS = "record_id string, record_type string, target_uri string, payload binary, payload_bytes long, payload_digest string, refers_to string"


def _clean(value: str) -> str:
    """A header value on one line."""
    return "".join(c if c > " " and c != "\x7f" else "%%%02X" % ord(c) for c in value)


def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = ["WARC/1.1", *[f"{k}: {v}" for k, v in headers.items() if v is not None], f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", 6, mtime=0)


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode(row: dict, date: str) -> bytes:
    """One record as a gzip member; digests and lengths are made anew from the payload."""
    payload = row["payload"]
    length, digest = (len(payload), _sha1(payload)) if payload is not None else (row["payload_bytes"], row["payload_digest"])
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode() + (payload or b"")
    revisit = payload is None
    return _record({
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{_clean(row['record_id'])}>", "WARC-Date": date,
        "WARC-Target-URI": _clean(row["target_uri"]) if row["target_uri"] else None, "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": f"<{_clean(row['refers_to'])}>" if revisit else None, "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_sha1(block)}", "Content-Type": "application/http; msgtype=response"}, block)


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write records to a new folder and return its manifest, one row per archive.

    records has the columns of RECORDS but record_type; a null payload makes a
    revisit, which needs payload_digest and refers_to.  Of rows with the same
    record_id one is written, a revisit if there is any.

    Records are compressed before they are dealt to shards, so a payload moves
    once and in the size that it has in the archive.
    """
    spark = records.sparkSession
    session.workers_can_import(spark)
    held = records.where("refers_to is null").agg(F.sum("payload_bytes")).first()[0] or 0  # reads no payload
    n_shards = max(1, -(-held // SHARD_BYTES))
    order = F.xxhash64("record_id")
    shard = F.least(F.floor((order / F.lit(2.0**64) + 0.5) * n_shards).cast("long"), F.lit(n_shards - 1))
    plain = records.select(shard.alias("shard"), order.alias("order"), "record_id", "target_uri", "payload", "payload_bytes", "payload_digest", "refers_to")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = pa.array([encode(row, date) for part in range(0, len(batch), 100) for row in batch.slice(part, 100).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], batch.column("payload").is_valid(), data], ["shard", "order", "record_id", "is_full", "data"])

    dealt = plain.mapInArrow(compress, "shard long, order long, record_id string, is_full boolean, data binary")
    dealt = dealt.repartitionById(n_shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "order", "record_id", "is_full")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, done, last = None, [], None

        def close() -> None:
            out["stream"].close()
            done.append((out["shard"], out["number"], out["temporary"], f"part-{out['shard']:08d}-{out['number']:05d}.warc.gz",
                         out["records"], out["bytes"], out["sha1"].hexdigest()))

        def add(data: bytes, is_record: bool = True) -> None:
            out["stream"].write(data)
            out["sha1"].update(data)
            out["bytes"] += len(data)
            out["records"] += is_record

        for batch in batches:
            for row in batch.to_pylist():
                if row["record_id"] == last:
                    continue
                last = row["record_id"]
                if out and (out["shard"] != row["shard"] or out["bytes"] >= archive_bytes):
                    close()
                    out = {"shard": row["shard"], "number": out["number"] + 1 if out["shard"] == row["shard"] else 0}
                elif not out:
                    out = {"shard": row["shard"], "number": 0}
                if "stream" not in out:
                    temporary = f".{uuid.uuid4().hex}.part"
                    out |= {"temporary": temporary, "stream": store.open_output_stream(f"{root}/{temporary}", compression=None), "sha1": hashlib.sha1(), "bytes": 0, "records": 0}
                    add(_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:archive:{row['shard']}:{out['number']}>", "WARC-Date": date,
                                 "Content-Type": "application/warc-fields"}, f"software: {SOFTWARE}\r\nformat: WARC File Format 1.1\r\n".encode()), False)
                add(row["data"])
        if out:
            close()
        columns = list(zip(*done)) or [[]] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()))],
                                         ["shard", "number", "temporary", "name", "n_records", "n_bytes", "sha1"])

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():  # a repeated task finds its work done
                if store.get_file_info(f"{root}/{row['temporary']}").type == fs.FileType.File:
                    store.move(f"{root}/{row['temporary']}", f"{root}/{row['name']}")
            yield batch

    written = rows.stored(dealt.mapInArrow(write, FILES), "written-archives")
    written.mapInArrow(rename, FILES).drop("temporary").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _parse(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """Records of an archive, without its warcinfo record."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while field := stream.readline().strip():
            name, _, value = field.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if headers["WARC-Type"] == "warcinfo":
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        length = int(http.rpartition(b"Content-Length: ")[2])
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        revisit = headers["WARC-Type"] == "revisit"
        if not revisit and (len(payload), _sha1(payload)) != (length, digest):
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
        refers = headers.get("WARC-Refers-To")
        yield (headers["WARC-Record-ID"][1:-1], headers["WARC-Type"], headers.get("WARC-Target-URI"), None if revisit else payload, length, digest, refers and refers[1:-1])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in a folder's manifest, with the columns of RECORDS; payloads are checked against their digests."""
    session.workers_can_import(spark)
    kinds = (pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string())
    names = [c.split()[0] for c in RECORDS.split(", ")]
    batch_of = lambda found: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*found)) or [[]] * 7, kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                found, size = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for record in _parse(stream):
                        found.append(record)
                        size += record[4] if record[3] is not None else 100
                        if size >= BATCH_BYTES:
                            yield batch_of(found)
                            found, size = [], 0
                yield batch_of(found)

    names_only = spark.read.parquet(f"{folder}/manifest").select("name")
    return names_only.repartition(max(1, min(names_only.count(), 10_000)), "name").mapInArrow(read, RECORDS)


def page_records(pages: DataFrame, least_revisit_bytes: int = 0) -> DataFrame:
    """Records for pages (page_id, url, html), each payload held once.

    Of pages with equal payloads of at least least_revisit_bytes, the one with
    the largest page_id holds it; smaller payloads are written each time.

    Every page gives a full record, and those that don't hold their payload also
    a revisit, which takes the full one's place in the archive.  So only digests
    are compared, and no payload waits for the others like it.  Rows that repeat
    in full are counted and dealt out again.
    """
    html = F.coalesce("html", F.lit(""))
    plain = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"), F.octet_length(html).cast("long").alias("payload_bytes"))
    record_id = lambda page, url, copy: F.concat_ws(":", F.lit("urn:page"), F.coalesce(page.cast("string"), F.lit("-")), F.col("sha1"), F.hex(F.xxhash64(url)), copy)
    own_id = record_id(F.col("page_id"), F.col("url"), F.col("copy").cast("string"))
    null = F.lit(None).cast("string")

    def full(each: DataFrame) -> DataFrame:
        return each.select(own_id.alias("record_id"), F.col("url").alias("target_uri"), F.encode("html", "UTF-8").alias("payload"),
                           "payload_bytes", null.alias("payload_digest"), null.alias("refers_to"))

    large = plain.where(F.col("payload_bytes") >= least_revisit_bytes)
    copies = rows.stored(large.groupBy("page_id", "url", "sha1", "payload_bytes").agg(F.count("*").alias("n")), "page-copies")
    holder = copies.groupBy("sha1").agg(F.max(F.struct("page_id", "url")).alias("holder"), F.sum("n").alias("alike")).where("alike > 1")
    each = copies.join(holder, "sha1").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n"))))
    again = each.where((F.col("copy") > 1) | ~F.struct("page_id", "url").eqNullSafe(F.col("holder"))).select(
        own_id.alias("record_id"), F.col("url").alias("target_uri"), F.lit(None).cast("binary").alias("payload"), "payload_bytes",
        _base32(F.col("sha1")).alias("payload_digest"), record_id(F.col("holder.page_id"), F.col("holder.url"), F.lit("1")).alias("refers_to"))
    found = full(large.withColumn("copy", F.lit(1))).unionByName(again)
    if least_revisit_bytes == 0:
        return found
    small = plain.where(F.col("payload_bytes") < least_revisit_bytes).groupBy(plain.columns).agg(F.count("*").alias("n"))
    return found.unionByName(full(small.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n"))))))


def _base32(digest: Column) -> Column:
    """A SHA-1 digest in hexadecimal as base32: each 10 digits are 8 letters of 5 bits."""
    bits = F.concat(*[F.lpad(F.conv(F.substring(digest, i, 10), 16, 2), 40, "0") for i in (1, 11, 21, 31)])
    letter = lambda i: F.substr(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), F.conv(F.substr(bits, i * 5 + 1, F.lit(5)), 2, 10).cast("int") + 1, F.lit(1))
    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(31)), letter), "")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page in the session's scratch folder, read the archives back, and return what they say of each page."""
    archive = session.new_folder(spark, "pages-warc")
    write_archives(page_records(rows.read_table(spark, folder, "pages")), archive)
    page = lambda c: F.try_element_at(F.split(c, ":"), F.lit(3)).try_cast("long")
    return read_archives(spark, archive).select(page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                                page(F.col("refers_to")).alias("refers_to"), "target_uri")
