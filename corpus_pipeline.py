"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is stored and read
back as the next stage's ``docs``.  All stages but the last return the columns of the
documents table.  ``folder`` holds the other tables a stage needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refectory.functions.joins import bounded_broadcast
from refectory.llm.decontamination import contaminated
from refectory.llm.line_dedup import remove_repeated_chunks
from refectory.llm.packing import pack_documents
from refectory.llm.quality import judge_documents
from refectory.llm.simhash import near_duplicate_groups
from refectory.llm.stored import stored


def document_key() -> Column:
    """doc_id and a hash of the text, since ids can be missing or shared; rows without an id
    come last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("version"))


def matching(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """``docs`` joined by ``how`` (left_semi or left_anti) with ``keys`` (doc_id, version)."""
    keys = bounded_broadcast(keys.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).distinct())
    return docs.join(keys, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_version")), how)


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that no quality rule rejects.

    The verdicts are stored first: a filter on them would otherwise be pushed down through
    all the counts, which makes the plan too large to optimize.
    """
    judged = judge_documents(docs.select("doc_id", "text")).select("doc_id", F.xxhash64("text").alias("version"), "kept")
    return matching(docs, stored(spark, judged, "verdicts").where("NOT kept"), "left_anti")


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the multi-line passages that earlier documents hold; documents of
    which nothing is left go."""
    # The counts of the removal have names that columns of the documents can have too.
    own = {c: f"_document_{c}" for c in ("n_lines", "n_removed") if c in docs.columns}
    shorter = remove_repeated_chunks(docs.withColumnsRenamed(own)).where("n_removed = 0 OR text != ''")
    shorter = shorter.drop("n_lines", "n_removed").withColumnsRenamed({new: old for old, new in own.items()})
    return shorter.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id.  Of
    rows that repeat both doc_id and text, one stays."""
    groups = near_duplicate_groups(spark, docs.select(document_key().alias("doc_id"), "text"))
    groups = stored(spark, groups.select("doc_id.*", (F.col("doc_id") == F.col("component_id")).alias("kept")), "near-duplicates")
    left = matching(docs, groups.where("NOT kept"), "left_anti")
    repeated = groups.where("kept").groupBy("doc_id", "version").count().where("count > 1")
    one = matching(left, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return matching(left, repeated, "left_anti").unionByName(one).select(docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = docs.select(document_key().alias("doc_id"), "text")
    leaks = contaminated(spark, keyed, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return matching(docs, stored(spark, leaks.select("doc_id.*"), "leaks"), "left_anti")


def best_fit_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's pieces in training sequences."""
    return pack_documents(spark, docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), name)
    return docs
