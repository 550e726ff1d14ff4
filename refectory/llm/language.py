"""Language identification with words first and character n-grams for the rest.

A known word scores with the logarithm of its relative frequency in each language.  An
unseen word falls back to its longest character n-grams that are known, from four
characters down to one, and scores with their average.  A text gets the language with the
highest total.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refectory.llm.text_sql import words
from refectory.llm.words import slices, split_words

UNKNOWN = "und"
# The model is fitted on at most this many labelled texts of each language, and keeps the
# most frequent words and n-grams of each.
TRAINING_TEXTS = 1_500
WORDS_KEPT = 30_000
GRAMS_KEPT = 30_000
LONGEST_GRAM = 4
# Rows of one language are ranked in so many parts.
PARTS = 64

_MARKS = string.punctuation + string.digits + "«»‹›„“”‚‘’¿¡…–—"


def plain(word: str) -> str:
    """Lower case without marks and digits at the ends; empty if no letter is left."""
    word = word.lower().strip(_MARKS)
    return word if any(map(str.isalpha, word)) else ""


def grams(word: str, length: int) -> list[str]:
    framed = f" {word} "
    return [framed[i : i + length] for i in range(len(framed) - length + 1)]


@dataclass
class LanguageModel:
    """Log frequencies by language of known words, and of n-grams by length."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: list[dict[str, np.ndarray]]
    memo: dict[str, int] = field(default_factory=dict)
    memo_scores: np.ndarray | None = None

    def word_scores(self, word: str) -> np.ndarray:
        if word in self.words:
            return self.words[word]
        for length in range(LONGEST_GRAM, 0, -1):
            known = self.grams[length - 1]
            if found := [known[g] for g in grams(word, length) if g in known]:
                return sum(found) / len(found)
        return np.zeros(len(self.languages))

    def _rows(self, distinct: list[str], most: int = 400_000) -> np.ndarray:
        """Scores of ``distinct`` words; those seen before are remembered."""
        if self.memo_scores is None or len(self.memo) > most:
            self.memo, self.memo_scores = {}, np.empty((0, len(self.languages)))
        if unseen := [w for w in distinct if w not in self.memo]:
            names = map(plain, unseen)
            zero = np.zeros(len(self.languages))
            scores = np.array([self.word_scores(w) if w else zero for w in names])
            self.memo.update(zip(unseen, range(len(self.memo), len(self.memo) + len(unseen)), strict=True))
            self.memo_scores = np.concatenate((self.memo_scores, scores))
        return self.memo_scores[np.fromiter(map(self.memo.__getitem__, distinct), np.int64, len(distinct))]

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """(language, probability) of each text; ``UNKNOWN`` and 0 without a letter."""
        found = split_words(texts)
        lettered = np.array([any(map(str.isalpha, w)) for w in found.distinct], np.int64)
        if not self.languages or not len(found.codes):
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        letters = np.r_[0, np.cumsum(lettered[found.codes])][found.offsets]
        scores = self._rows(found.distinct)[found.codes]
        totals = np.diff(np.concatenate((np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0)))[found.offsets], axis=0)
        best = totals.argmax(axis=1)
        chance = 1 / np.exp(np.maximum(totals - totals.max(axis=1, keepdims=True), -700)).sum(axis=1)
        has_letter = np.diff(letters) > 0
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letter, strict=True)]
        return names, np.where(has_letter, chance, 0.0)


def _log_frequencies(counts: list[dict[str, int]]) -> dict[str, np.ndarray]:
    """Log relative frequencies by language, with one added to every count."""
    totals = np.array([sum(c.values()) + len(c) + 1 for c in counts], float)
    keys = set().union(*counts)
    return {k: np.log((np.array([c.get(k, 0) for c in counts]) + 1) / totals) for k in keys}


def _first_of_each(rows: DataFrame, group: str, order: list, count: int) -> DataFrame:
    """The first ``count`` rows of each ``group``.  Parts of a group are cut first, so that no
    task orders a whole one."""
    for keys in ([group, "_part"], [group]):
        rows = rows if "_part" in rows.columns else rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS)))
        rows = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("_rank") <= count)
    return rows.drop("_part", "_rank")


def learn_languages(labelled: DataFrame, key: str = "doc_id", texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit a model on ``labelled`` (``key``, text, lang); NULL labels and texts are left out.

    At most ``texts`` rows of each language take part, chosen by a hash of ``key``.  Spark
    counts their words; the driver gets the most frequent ``WORDS_KEPT`` of each language.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    chosen = _first_of_each(rows.select(key, "lang"), "lang", [F.xxhash64(key), key], texts).select(key).distinct()
    counts = (
        rows.join(chosen, key, "left_semi")
        .select("lang", F.explode(words(F.col("text"))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    kept = _first_of_each(counts, "lang", [F.desc("count"), "word"], WORDS_KEPT).collect()
    languages = sorted({r["lang"] for r in kept})
    by_word: list[dict[str, int]] = [{} for _ in languages]
    by_gram: list[list[dict[str, int]]] = [[{} for _ in languages] for _ in range(LONGEST_GRAM)]
    for r in kept:
        if word := plain(r["word"]):
            lang = languages.index(r["lang"])
            by_word[lang][word] = by_word[lang].get(word, 0) + r["count"]
            for length in range(1, LONGEST_GRAM + 1):
                own = by_gram[length - 1][lang]
                for g in grams(word, length):
                    own[g] = own.get(g, 0) + r["count"]
    top = lambda c: dict(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:GRAMS_KEPT])
    return LanguageModel(languages, _log_frequencies(by_word), [_log_frequencies([top(c) for c in own]) for own in by_gram])


def identify_languages(spark: SparkSession, docs: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) of each row of ``docs`` (with a text)."""
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch)):
            names, scores = shared.value.identify(batch["text"])
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(names, pa.string()), pa.array(scores)], [key, "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(predict, f"`{key}` {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document.  A third of the documents, by checksum of their id,
    takes no part in the learning and is marked as held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_languages(docs.where(~held_out))
    return identify_languages(spark, docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
