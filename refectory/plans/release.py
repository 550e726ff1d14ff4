"""Copies of the log and the card holders without personal data."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def pseudonym(value: Column, kind: str, secret: str) -> Column:
    """A keyed hash of ``value``: the same for equal values of one ``kind`` and one
    ``secret``.  NULL and the empty text stay as they are.

    The secret is hashed in twice, before and after the value, so nobody without it can try
    out all numbers.  128 bits of the hash keep different numbers apart; hashes don't compress,
    and they make up most of the copy.
    """
    inner = F.sha2(F.concat(F.lit(f"{secret}\0{kind}\0"), value.cast("string")), 256)
    short = F.base64(F.unhex(F.substring(F.sha2(F.concat(F.lit(f"{secret}\0"), inner), 256), 1, 32)))
    return F.when(value.cast("string") == "", "").otherwise(F.concat(F.lit("p"), F.rtrim(short, F.lit("="))))


def release_copies(spark: SparkSession, log: DataFrame, people: DataFrame, secret: str, out_dir: str) -> DataFrame:
    """Write ``access_log`` and ``people`` copies to ``out_dir`` and return the former.

    Badge and card numbers are replaced by pseudonyms, the same in both copies, so events
    lead to the same card holders as before.  Of the card holders only the codes that decide
    prices are kept.
    """
    if not secret:
        raise ValueError("a secret is required")
    number = lambda name, kind: pseudonym(F.col(name), kind, secret).alias(name)
    log.withColumns({"pin": number("pin", "badge"), "card_no": number("card_no", "card")}).write.parquet(os.path.join(out_dir, "access_log"))
    people.select(
        number("user_id", "holder"), number("badge", "badge"), number("card", "card"), "diet", "category", "plan"
    ).write.parquet(os.path.join(out_dir, "people"))
    return spark.read.parquet(os.path.join(out_dir, "access_log"))
