"""Mixing sources to target weights by pivotal rounding.

Every document of a source should be taken ``target / source size`` times.  The whole part
of that rate is taken as it is; what remains is a fraction of a copy, counted in words.
Pivotal rounding makes the fractions whole: two documents meet, words move from one to the
other in a random direction until one of them is taken either fully or not at all, and the
other meets the next document with what it has left.  The odds keep every document's
expected share, and the words of a source never change.

Documents are paired in arrays of about ``GROUP`` documents, level by level; each array
leaves one document, and these form the arrays of the next round.  So a source of any size
is rounded by a tree of small tasks.  All of it is built-in SQL functions, and the random
choices are hashes of the document ids, so a rerun gives the same mix.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refectory.llm.stored import stored

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
GROUP = 1000
# Halvings of an array: enough for twice the expected size.
LEVELS = 11
SEED = 13


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """source, number, documents, source_size and target of each source in ``sizes``
    (source, size).

    The sources, in the order of their names with NULL last, get ``weights`` in turn and
    share all words by weight.  A target stops at ``most`` times the source's size, and the
    excess goes to the others by weight.  There is one row for each source, so these steps
    are small.
    """
    sources = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("size").alias("source_size"))
    sources = sources.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(F.col("number") - 1, F.lit(len(weights))))
    sources = sources.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    # Sources that reach their cap first come first.  The level is what the others get for
    # each unit of weight; it holds from the first source that doesn't reach its cap.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    capped = F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1))
    others = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - F.coalesce(capped, F.lit(0))) / others
    levels = sources.withColumn("level", F.when(level * F.col("weight") <= F.col("cap"), level))
    found = F.first("level", ignorenulls=True).over(everything)
    target = F.least(F.col("cap").cast("double"), found * F.col("weight"))
    return levels.select("source", "number", "documents", "source_size", F.coalesce(target, F.col("cap").cast("double")).alias("target"))


def paired(left: Column) -> Column:
    """Each document of the first half of ``left`` with one of the second half, as
    (taker, giver): the direction in which words will move."""
    half = F.ceil(F.size(left) / 2).cast("int")

    def meet(a: Column, place: Column) -> Column:
        b = F.get(left, place + half)
        to_a = F.least(a["size"] - a["words"], b["words"])
        to_b = F.least(a["words"], b["size"] - b["words"])
        chance = F.pmod(F.xxhash64(a["doc_id"], b["doc_id"], F.lit(SEED)), F.lit(1 << 52)) / float(1 << 52)
        # Without a partner (b is NULL) the document stays as it is.
        a_takes = b.isNull() | (chance * (to_a + to_b) < to_b)
        return F.struct(F.when(a_takes, a).otherwise(b).alias("taker"), F.when(a_takes, b).otherwise(a).alias("giver"))

    return F.transform(F.slice(left, F.lit(1), half), meet)


def document(who: Column, words: Column) -> Column:
    return F.struct(who["doc_id"].alias("doc_id"), who["size"].alias("size"), words.cast("double").alias("words"))


def settled(pair: Column) -> Column:
    """The document of ``pair`` that is now taken fully or not at all; NULL without a giver."""
    taker, giver = pair["taker"], pair["giver"]
    emptied = giver["words"] <= taker["size"] - taker["words"]
    return F.when(giver.isNotNull(), F.when(emptied, document(giver, F.lit(0))).otherwise(document(taker, taker["size"])))


def remaining(pair: Column) -> Column:
    """The other document of ``pair``, with the words it has left."""
    taker, giver = pair["taker"], pair["giver"]
    room = taker["size"] - taker["words"]
    return (
        F.when(giver.isNull(), taker)
        .when(giver["words"] <= room, document(taker, taker["words"] + giver["words"]))
        .otherwise(document(giver, giver["words"] - room))
    )


def round_groups(shares: DataFrame, groups: Column, turn: int) -> DataFrame:
    """number, settled and left (arrays of documents) for each group of ``shares`` (number,
    documents, doc_id, size, words)."""
    place = F.xxhash64("doc_id", F.lit(SEED + turn))
    members = F.sort_array(F.collect_list(F.struct(place.alias("place"), "doc_id", "size", "words")))
    rows = shares.groupBy("number", "documents", F.pmod(place, groups).alias("part")).agg(members.alias("left"))
    rows = rows.withColumn("left", F.transform("left", lambda d: document(d, d["words"])))
    for level in range(LEVELS):
        rows = rows.withColumn(f"pairs_{level}", paired(F.col("left"))).withColumn("left", F.transform(f"pairs_{level}", remaining))
    done = F.concat(*(F.transform(f"pairs_{level}", settled) for level in range(LEVELS)))
    return rows.select("number", "documents", F.filter(done, lambda d: d.isNotNull()).alias("settled"), "left")


def mix_sources(
    spark: SparkSession, sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES, group: int = GROUP
) -> DataFrame:
    """doc_id, source, size, source_size, target and taken for each row of ``sizes``
    (doc_id, source, size in words).

    ``taken`` is the number of words of the document that the mix takes, repeats counted: a
    whole number of copies, at most ``most``.  One document of each source can end with a
    part of a copy, so that the source meets its target to the word.  Empty documents are
    taken 0 words.  NULL is a source of its own.  Rows that share a doc_id are rounded one
    by one, in the same group.
    """
    targets = stored(spark, source_targets(sizes, weights, most), "source-targets")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    known = F.broadcast(targets.withColumnRenamed("source", "name").withColumn("copies", F.floor(rate)).withColumn("part", rate - F.floor(rate)))
    shares = sizes.join(known, F.col("source").eqNullSafe(F.col("name"))).select(
        "number", "documents", "doc_id", "size", (F.col("part") * F.col("size")).alias("words")
    )
    left, turn, rounded = targets.agg(F.max("documents")).first()[0] or 0, 1, []
    while True:
        groups = F.ceil(F.col("documents") / group**turn)
        tree = stored(spark, round_groups(shares, groups, turn), f"rounded-{turn}")
        rounded.append(tree.select("number", F.explode("settled").alias("document")))
        rest = tree.select("number", "documents", F.explode("left").alias("document"))
        if left <= group:
            break
        left, turn, shares = ceil(left / group), turn + 1, rest.select("number", "documents", "document.*")
    rounded.append(rest.drop("documents"))
    every = rounded[0]
    for part in rounded[1:]:
        every = every.unionByName(part)
    taken = F.col("copies") * F.col("document.size") + F.round("document.words").cast("long")
    return every.join(known, "number").select(
        "document.doc_id", F.col("name").alias("source"), "document.size", "source_size", "target", taken.alias("taken")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents of ``folder``, whose sources weigh 1, 2 and 3 in turn."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return mix_sources(spark, stored(spark, docs.select("doc_id", "source", words.alias("size")), "document-sizes"))
