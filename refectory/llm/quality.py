"""Quality rules for documents, run as a short-circuit cascade.

A document stays if no rule rejects it, so the order of the rules never changes the
result, only the work.  Each rule is first tried on a small sample: its time there is its
cost, the share it rejects is its selectivity.  The rules then run in the order of
rejections per second, and a document leaves at the first rule that rejects it.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refectory.llm.text_sql import count_of, trimmed, words

# About this many documents are drawn to order the rules.
SAMPLE_ROWS = 2_000
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for documents to drop; it may use the text and the counts of
    ``with_counts``."""

    name: str
    rejects: Column


def default_rules() -> list[Rule]:
    """Rules on how a text is written, each with room for ordinary prose in any language.

    ``symbols``: over one of ``#*$%&|<>`` for ten words.  ``word_length``: words of under
    2.5 or over 12 code points on average.  ``stutter``: over 30% of the words repeat the
    word before.  ``letters``: under half of the words hold a letter.  ``shouting``: over
    half of the text's letters are capitals.  ``lines``: over half of the lines repeat an
    earlier line.
    """
    text, n = F.col("text"), F.col("n_words")
    # From a word's first letter to its end: one match for each word with a letter.
    with_letter = F.regexp_count(text, F.lit(r"\p{L}[^\x20\x09-\x0D]*"))
    stutter = F.filter(F.col("word_hashes"), lambda h, i: h == F.get(F.col("word_hashes"), i - 1))
    return [
        Rule("symbols", F.col("n_symbols") * 10 > n),
        Rule("word_length", ~F.col("word_chars").between(n * 2.5, n * 12)),
        Rule("stutter", F.size(stutter) * 10 > n * 3),
        Rule("letters", with_letter * 2 < n),
        Rule("shouting", count_of(text, r"\P{Lu}") * 2 > count_of(text, r"\P{L}")),
        Rule("lines", F.col("n_dup_lines") * 2 > F.col("n_lines")),
    ]


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (lines with a
    word), ``n_dup_lines`` (of them, equal to an earlier one), ``n_repeat_words`` (words in
    5-word windows that the text holds at least twice) and ``word_hashes``.

    Windows are compared through their 64-bit hashes, sorted with the places of the windows,
    so that one sort finds all repeats and where they are.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: trimmed(line) != "")
    # Each step refers to arrays of the step before more than once, which keeps Spark from
    # merging the steps and computing those arrays again for every element.
    step = docs.withColumns({"_words": words(F.col("text")), "_lines": lines})
    step = step.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": count_of(text, r"[^#*$%&|<>]"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "word_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        }
    ).drop("_words", "_lines")
    at = lambda i: F.get(F.col("word_hashes"), i)
    windows = F.transform(
        F.sequence(F.lit(0), F.size("word_hashes") - WINDOW), lambda i: F.xxhash64(*(at(i + k) for k in range(WINDOW)))
    )
    step = step.withColumn("_windows", F.when(F.col("n_words") > WINDOW, windows))
    # Most texts repeat no window; a set of hashes shows that without sorting.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    keys = F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
    step = step.withColumn("_keys", F.when(repeats, F.sort_array(keys))).drop("_windows")
    hash_at = lambda i: F.get(F.col("_keys"), i)["hash"]
    repeated = F.filter("_keys", lambda k, i: (k["hash"] == hash_at(i + 1)) | ((i > 0) & (k["hash"] == hash_at(i - 1))))
    step = step.withColumn("_starts", F.sort_array(F.transform(repeated, lambda k: k["place"].cast("long")))).drop("_keys")
    # A window adds the words up to the next repeated window's start, five at most.
    added = F.transform(
        "_starts", lambda s, i: F.least(F.lit(WINDOW).cast("long"), F.coalesce(F.get(F.col("_starts"), i + 1) - s, F.lit(WINDOW)))
    )
    covered = F.coalesce(F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0).cast("long"))
    return step.withColumn("n_repeat_words", covered).drop("_starts")


def order_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """``rules`` by rejections per second on ``sample``, a few documents with their counts;
    rules that reject nothing there come last, the cheapest first."""
    sample = sample.persist()
    sample.count()
    try:
        def rate(rule: Rule) -> tuple[float, float]:
            began = time.perf_counter()
            rejected = sample.where(rule.rejects).count()
            cost = time.perf_counter() - began
            return -rejected / cost, cost

        return sorted(rules, key=rate)
    finally:
        sample.unpersist()


def passes(rules: list[Rule]) -> Column:
    """False at the first rule that rejects; later rules are then not evaluated.  A rule
    without an answer (NULL) doesn't reject."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, F.lit(False)).otherwise(verdict)
    return verdict


def judge_documents(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``docs`` (with a ``text``) with its counts, ``base_failed`` (under 10 words, or over
    20% of the words in repeated windows) and ``kept``.

    Store the result before filtering on it: Spark would push the filter down through all
    the counts and plan for a very long time.

    NULL and blank texts have no words and fail.  Columns of ``docs`` with the names of
    the counts are replaced.
    """
    counted = with_counts(docs)
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    # A drawn share needs no shuffle; a limit would send rows of every task to one.
    share = min(1.0, SAMPLE_ROWS / max(docs.count(), 1))
    ordered = order_rules(with_counts(docs.sample(share, seed=1)), rules or default_rules())
    return counted.withColumn("base_failed", base).withColumn(
        "kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(passes(ordered))
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    judged = judge_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
