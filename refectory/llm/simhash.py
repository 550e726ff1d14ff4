"""SimHash near-duplicates by meeting in the middle.

Two fingerprints that differ in at most ``r`` bits share a value that is within
``ceil(r / 2)`` bits of one and ``floor(r / 2)`` bits of the other.  Every distinct
fingerprint therefore emits all its variants within ``ceil(r / 2)`` bits; equal variants
meet after one shuffle.  A variant's group holds distinct fingerprints close to it, so its
size is bounded by the number of variants of one fingerprint, however many copies a
document has.  Within a group each member is linked to one hub, not to all others, and
connected components turn the links into groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refectory.functions.components import connected_components
from refectory.llm.stored import stored
from refectory.llm.words import slices

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42


def shingle_digests(text: str, width: int) -> list[int]:
    """XXH64 of each run of ``width`` words after lower-casing A-Z, repeats included; of
    the whole sequence when it is shorter; none without words."""
    words = text.encode().lower().split()
    if len(words) <= width:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else []
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = list(accumulate(len(w) + 1 for w in words))
    return [digest(joined[a : b - 1], SEED) for a, b in zip([0, *ends], ends[width - 1 :], strict=False)]


def simhash(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """Bit ``i`` is 1 if it is set in over half of the shingle digests; 0 without words."""
    digests = np.array(shingle_digests(text or "", width), ">u8")
    ones = np.zeros(64, np.int64)
    for block in np.array_split(digests, len(digests) // 65536 + 1):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(digests)).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and its fingerprint as a signed 64-bit number; NULL text has fingerprint 0."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch)):
            found = np.array([simhash(t, width) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, fingerprint bigint")


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) that connect any two of the distinct ``prints`` (fingerprint) that
    differ in at most ``max_bits`` bits; every link joins two such prints."""
    masks = [sum(1 << b for b in bits) for n in range((max_bits + 1) // 2 + 1) for bits in combinations(range(64), n)]
    flips = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in masks))
    variants = prints.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant")
    )
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("variant"))) <= max_bits // 2
    hub = F.min(F.when(near, F.col("fingerprint"))).over(Window.partitionBy("variant"))
    return (
        variants.select(F.col("fingerprint").alias("src"), hub.alias("dst"))
        .where("src != dst")
        .distinct()
        .where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)
    )


def near_duplicate_groups(
    spark: SparkSession, docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """doc_id, fingerprint and component_id (the smallest doc_id that can be reached over
    links) of each row of ``docs`` (doc_id, text).

    Texts without words have fingerprint 0 and are linked like any other.  Rows without a
    doc_id get a fingerprint and their group's id, but never name a group, unless no
    member has an id; then component_id is NULL.
    """
    prints = stored(spark, fingerprints(docs, width), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(spark, close_links(classes.select("fingerprint"), max_bits))
    grouped = classes.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: fingerprints of 3-word shingles that differ
    in at most 2 bits are linked."""
    groups = near_duplicate_groups(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
