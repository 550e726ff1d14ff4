"""Removal of multi-line passages that repeat across a corpus.

A passage repeats if two or more of its lines follow each other somewhere earlier too, by
doc_id and then by place.  So a line goes if it and a neighbour occurred together before,
whatever surrounds them; the first occurrence stays.  Blank lines count as part of the line
before them.

Each text is cut into chunks where a rolling hash over the hashes of the last few lines says
so, and lines added or removed elsewhere don't shift these borders.  Neighbouring chunks share the line at their border, and
every pair of adjacent lines is in exactly one chunk.  Equal chunks are found first; then
the pairs of each chunk's first occurrence are compared, which finds the rest of a passage
that begins or ends inside a chunk.  SHA-256 finds equal passages, and a passage is removed
only where its bytes equal those of the first occurrence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refectory.llm.stored import stored
from refectory.llm.text_sql import trimmed

# One line in so many is a border.
CHUNK_LINES = 4
# Lines that the rolling hash covers, and the factor by which it weighs a line more than the next.
WINDOW_LINES = 3
ROLLING_BASE = 31


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _passage(lines: Column, head: Column, tail: Column) -> Column:
    return F.array_join(F.slice(lines, head + 1, tail - head + 1), "\n")


def line_chunks(docs: DataFrame) -> DataFrame:
    """doc_id, version (a hash of the text), digest, start, stop, head, tail (line numbers from
    0) and pairs (the same but for doc_id and version, for each two adjacent lines) of each chunk.

    Lines without a word belong to the line before them, at the start of a text to the first
    one with a word.  They are compared only between two lines, not after the last: a passage
    covers the lines from start up to stop, and its text is that of the lines head to tail.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), lines.alias("lines"))
    numbered = F.transform("lines", lambda line, i: F.when(trimmed(line) != "", i))
    rows = rows.withColumn("at", F.array_compact(numbered))
    # Line hashes of 31 bits, so that the weighted sums stay within a long.
    line_hash = lambda i: F.pmod(F.xxhash64(F.get(F.col("lines"), i)), F.lit(2**31))
    rows = rows.withColumn("hashes", F.transform("at", line_hash))
    at = lambda k: F.get(F.col("at"), k)

    def rolling_hash(k: Column) -> Column:
        before = (F.coalesce(F.get(F.col("hashes"), k - j), F.lit(0)) * ROLLING_BASE**j for j in range(WINDOW_LINES))
        return reduce(Column.__add__, before)

    def pair(i: Column, k: Column) -> Column:
        return F.struct(
            _digest(_passage(F.col("lines"), i, at(k + 1))).alias("digest"),
            F.when(k == 0, F.lit(0)).otherwise(i).alias("start"),
            F.coalesce(at(k + 2), F.size("lines")).alias("stop"),
            i.alias("head"),
            at(k + 1).alias("tail"),
            ((k == 0) | (F.pmod(rolling_hash(k), F.lit(CHUNK_LINES)) == 0)).alias("border"),
        )

    but_last = F.slice("at", F.lit(1), F.greatest(F.size("at") - 1, F.lit(0)))
    rows = rows.select("doc_id", "version", F.transform(but_last, pair).alias("pairs"))
    rows = rows.withColumn("borders", F.array_compact(F.transform("pairs", lambda p, k: F.when(p["border"], k))))
    until = lambda j: F.coalesce(F.get(F.col("borders"), j + 1), F.size("pairs"))
    chunks = F.transform("borders", lambda k, j: F.slice("pairs", k + 1, until(j) - k))
    rows = rows.select("doc_id", "version", F.explode(chunks).alias("pairs"))
    return rows.select(
        "doc_id",
        "version",
        F.get(F.col("pairs.start"), F.lit(0)).alias("start"),
        F.element_at(F.col("pairs.stop"), -1).alias("stop"),
        F.get(F.col("pairs.head"), F.lit(0)).alias("head"),
        F.element_at(F.col("pairs.tail"), -1).alias("tail"),
        _digest(F.array_join(F.transform("pairs.digest", lambda d: F.hex(d)), "")).alias("digest"),
        F.transform("pairs", lambda p: p.dropFields("border")).alias("pairs"),
    )


def _with_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with ``_passages``, the structs of ``passages`` (doc_id, version, passage) that
    belong to each text; NULL where there are none."""
    of_text = passages.groupBy(F.col("doc_id").alias("_lines_id"), F.col("version").alias("_lines_version"))
    same = F.col("doc_id").eqNullSafe(F.col("_lines_id")) & (F.xxhash64("text") == F.col("_lines_version"))
    joined = docs.join(of_text.agg(F.collect_set("passage").alias("_passages")), same, "left")
    return joined.drop("_lines_id", "_lines_version")


def _first_occurrences(docs: DataFrame, distinct: DataFrame, pairs: DataFrame) -> DataFrame:
    """digest, first (doc_id, start and version), ``until`` (where its first two lines end) and
    ``original`` (its text) of the chunks and pairs of lines that occur more than once."""
    place = ["doc_id", "start", "version"]
    chunks = distinct.where("n > 1").select(
        "digest",
        *[f"first.{c}" for c in place],
        F.get(F.col("first.pairs.stop"), F.lit(0)).alias("until"),
        F.get(F.col("first.pairs.head"), F.lit(0)).alias("head"),
        F.element_at(F.col("first.pairs.tail"), -1).alias("tail"),
    )
    first = F.min(F.struct(*place, F.col("stop").alias("until"), "head", "tail")).alias("first")
    common = pairs.groupBy("digest").agg(first, F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first.*")
    firsts = chunks.unionByName(common)
    placed = firsts.select("doc_id", "version", F.struct("digest", F.struct(*place).alias("first"), "until", "head", "tail").alias("passage"))

    def with_text(lines: Column) -> Column:
        text = lambda p: _passage(lines, p["head"], p["tail"])
        return F.transform("_passages", lambda p: F.struct(p["digest"], p["first"], p["until"], text(p).alias("original")))

    # The array of one element keeps a text from being split anew for each passage.
    found = F.flatten(F.transform(F.array(F.split("text", "\n")), with_text))
    # Rows that repeat both doc_id and text give the same passages.
    return _with_passages(docs.select("doc_id", "text"), placed).select(F.inline(found)).dropDuplicates(["digest"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, version and passage (start, stop, head, tail and ``original``, the text to be
    compared with) for each passage seen earlier.  Passages may overlap.

    Equal chunks and pairs are aggregated before the shuffle, and their occurrences are found
    again in a join that adaptive execution can split, so a passage that a third of all
    documents share stays out of any single task.  Lines that a place shares with the first
    two of the first occurrence stay: of a line repeated many times, two are left.
    """
    chunks = line_chunks(docs)
    first = F.min(F.struct("doc_id", "start", "version", "pairs")).alias("first")
    distinct = stored(docs.sparkSession, chunks.groupBy("digest").agg(first, F.count(F.lit(1)).alias("n")), "line-chunks")
    pairs = distinct.select("first.doc_id", "first.version", F.inline("first.pairs"))
    firsts = _first_occurrences(docs, distinct, pairs)
    found = chunks.drop("pairs").unionByName(pairs).join(firsts, "digest")
    found = found.where(~F.struct("doc_id", "start", "version").eqNullSafe(F.col("first")))
    within = F.struct("doc_id", "version").eqNullSafe(F.struct("first.doc_id", "first.version"))
    start = F.when(within, F.greatest("start", "until")).otherwise(F.col("start"))
    return found.select("doc_id", "version", F.struct(start.alias("start"), "stop", "head", "tail", "original").alias("passage"))


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` (with doc_id and text) with repeated passages removed from ``text``, plus
    ``n_lines`` and ``n_removed`` (lines before, and lines removed).

    Texts of one line, NULL texts and texts without repeats stay as they are; a text of
    which every line is removed becomes empty.  Rows that repeat both doc_id and text count
    as one document.
    """
    found = _with_passages(docs.drop("n_lines", "n_removed"), repeated_passages(docs))
    lines = F.split("text", "\n")
    found = found.withColumn("_lines", F.when(F.col("_passages").isNotNull(), lines))
    equal = F.filter("_passages", lambda p: _passage(F.col("_lines"), p["head"], p["tail"]) == p["original"])
    gone = F.flatten(F.transform(equal, lambda p: F.sequence(p["start"], p["stop"] - 1)))
    found = found.withColumn("_kept", F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), gone))
    return found.withColumns(
        {
            "n_lines": F.coalesce(F.size(lines), F.lit(0)).cast("long"),
            "n_removed": F.coalesce(F.size("_lines") - F.size("_kept"), F.lit(0)).cast("long"),
            "text": F.when(F.col("_kept").isNull(), F.col("text")).otherwise(
                F.array_join(F.transform("_kept", lambda i: F.get(F.col("_lines"), i)), "\n")
            ),
        }
    ).drop("_passages", "_kept", "_lines")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and after the removal of repeated passages, and a digest of what is
    left, for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_chunks(docs).select(
        "doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
