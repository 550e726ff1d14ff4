"""Tokenized documents as length-delimited binary records with a separate offset index.

A data file is a sequence of frames, all numbers little-endian::

    uint64 payload length | uint32 masked crc32 of those 8 bytes
    payload               | uint32 masked crc32 of the payload

A payload is the document's int64 key followed by its token ids, as uint16 where the
vocabulary fits and uint32 otherwise.  The index beside it holds one fixed-size entry for
each record (key, byte offset, token count), so a reader can fetch records in any order.

Every task attempt writes files of its own and reports them; the stored manifest names
only those of the attempts that counted.  A retried or speculative task therefore never
mixes with another one.  Documents are partitioned by key range and sorted, so the files,
in manifest order, hold all documents in ascending key order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refectory.llm.stored import stored
from refectory.llm.token_ids import text_encoder, vocabulary_path, with_end_ids
from refectory.llm.words import slices
from refectory.session import new_work_dir

INDEX_ENTRY = np.dtype([("key", "<i8"), ("offset", "<u8"), ("tokens", "<u8")])
READ_BYTES = 8 << 20
MANIFEST = "file string, first_key bigint, records bigint, tokens bigint, width int"
SEQUENCES = "doc_id bigint, start bigint, ids binary"


def masked(checksum: int) -> int:
    """A rotated checksum plus a constant: the checksum of data that holds checksums
    itself stays meaningful."""
    return ((checksum >> 15 | checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    head = struct.pack("<Q", len(payload))
    return b"".join(
        (head, struct.pack("<I", masked(zlib.crc32(head))), payload, struct.pack("<I", masked(zlib.crc32(payload))))
    )


def unframe(data: memoryview, at: int = 0) -> memoryview:
    """The payload of the frame at ``at``; ValueError if it is damaged."""
    head = data[at : at + 8]
    size = int.from_bytes(head, "little")
    payload = data[at + 12 : at + 12 + size]
    if int.from_bytes(data[at + 8 : at + 12], "little") != masked(zlib.crc32(head)) or int.from_bytes(
        data[at + 12 + size : at + 16 + size], "little"
    ) != masked(zlib.crc32(payload)):
        raise ValueError(f"damaged record at byte {at}")
    return payload


def write_records(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write them; returns the manifest, a row per file.

    A NULL text counts as empty; rows without a doc_id are refused with an error, since
    they have no place in the order.  An empty table gives an empty manifest.
    """
    path, folder = vocabulary_path(vocabulary), new_work_dir(spark, "token-records")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (part for batch in batches for part in slices(batch))
        if (batch := next(batches, None)) is None:
            return
        encoder = text_encoder(path)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name, first, records, tokens, offset = f"part-{uuid.uuid4().hex}", batch["doc_id"][0].as_py(), 0, 0, 0
        with (
            store.open_output_stream(f"{base}/{name}.records") as data,
            store.open_output_stream(f"{base}/{name}.index") as index,
        ):
            while batch is not None:
                ids, ends = with_end_ids(*encoder.encode(batch["text"]))
                keys, ids = batch["doc_id"].to_numpy(), ids.astype(f"<u{width}")
                frames = [
                    frame(key.tobytes() + ids[a:b].tobytes())
                    for key, a, b in zip(keys.astype("<i8"), ends[:-1], ends[1:], strict=True)
                ]
                entries = np.empty(len(keys), INDEX_ENTRY)
                after = offset + np.cumsum([len(f) for f in frames])
                entries["key"], entries["tokens"] = keys, np.diff(ends)
                entries["offset"] = np.r_[offset, after[:-1]]
                data.write(b"".join(frames))
                index.write(entries.tobytes())
                offset, records, tokens = int(after[-1]), records + len(keys), tokens + len(ids)
                batch = next(batches, None)
        row = {"file": f"{folder}/{name}", "first_key": first, "records": records, "tokens": tokens, "width": width}
        yield pa.RecordBatch.from_pylist([row], schema=manifest_schema)

    manifest_schema = pa.schema(
        [("file", pa.string()), ("first_key", pa.int64()), ("records", pa.int64()), ("tokens", pa.int64()), ("width", pa.int32())]
    )
    ordered = (
        docs.select(F.coalesce("doc_id", F.raise_error(F.lit("a document has no doc_id"))).alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    return stored(spark, ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_index(file: str) -> np.ndarray:
    store, base = fs.FileSystem.from_uri(file)
    with store.open_input_stream(f"{base}.index") as stream:
        return np.frombuffer(stream.read(), INDEX_ENTRY)


def read_sequence(file: str, entry: np.void, width: int) -> np.ndarray:
    """The token ids of one record, fetched through its index entry."""
    store, base = fs.FileSystem.from_uri(file)
    with store.open_input_file(f"{base}.records") as data:
        size = 24 + width * int(entry["tokens"])
        return np.frombuffer(unframe(memoryview(data.read_at(size, int(entry["offset"])))), f"<u{width}", offset=8)


def read_records(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (little-endian uint32) of
    every record, with all checksums verified.  A task reads one file in bounded parts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            index, start, width = read_index(row["file"]), row["start"], row["width"]
            store, base = fs.FileSystem.from_uri(row["file"])
            sizes = 24 + width * index["tokens"].astype(np.int64)
            part = np.cumsum(sizes) // READ_BYTES
            with store.open_input_file(f"{base}.records") as data:
                for own in np.split(index, np.flatnonzero(np.diff(part)) + 1):
                    first = int(own["offset"][0])
                    block = memoryview(data.read_at(int(own["offset"][-1] + 24 + width * own["tokens"][-1]) - first, first))
                    payloads = [unframe(block, int(at) - first) for at in own["offset"]]
                    before = np.r_[0, np.cumsum(own["tokens"].astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([int.from_bytes(p[:8], "little", signed=True) for p in payloads], pa.int64()),
                            pa.array(start + before[:-1], pa.int64()),
                            pa.array([np.frombuffer(p, f"<u{width}", offset=8).astype("<u4").tobytes() for p in payloads], pa.binary()),
                        ],
                        ["doc_id", "start", "ids"],
                    )
                    start += int(before[-1])

    # One row for each file, so this running sum is over a short table.
    earlier = Window.orderBy("first_key", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    # A fixed number of partitions, which adaptive execution leaves as they are.
    return files.repartitionByRange(max(1, manifest.count()), "first_key").mapInArrow(read, SEQUENCES)


def token_record_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records, read the files back and return a line for
    each document: its place in the stream of ids, its length and a checksum."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    back = read_records(spark, write_records(spark, docs))
    return back.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
