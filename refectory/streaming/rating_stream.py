"""Continuous rating: charges known before the month closes.

Each micro-batch looks up the card holders of its dining swipes once, and rates them with the
batch operators against the fixed card holders, readers, exemptions and loaded tariffs (the
same code as the month close).  A batch writes two outputs under its batch id:

* ``charges`` - its billable charges: each charge of a repeatable meal, and for each
                once-per-meal group touched by the batch its best row within the batch,
* ``unknown`` - swipes that bill nobody.

The repeat rule then chooses among the charges of all batches, so a swipe that arrives late
but is earlier than the kept one retracts and replaces it the moment its batch lands.  Copies
of an event give equal rows, which count once after any delay; no event has to be remembered.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refectory.functions.joins import distinct_rows, tasks_for
from refectory.functions.periods import normalize_periods
from refectory.functions.text import is_blank_name
from refectory.operators import rating
from refectory.operators.swipes import swipe_events
from refectory.rules import DEFAULT_RULES, BillingRules
from refectory.streaming.batches import read_batches, run_available, write_batch
from refectory.streaming.log_streams import first_copies

STREAM_CHARGE_COLUMNS = [
    "period", "id", "first_name", "last_name", "account", "meal", "income", "day", "hm", "amount",
]
# Given with each charge so head counts need no second lookup.
STREAM_ROW_COLUMNS = STREAM_CHARGE_COLUMNS + ["diet", "category"]


def unknown_swipes(resolved: DataFrame, periods) -> DataFrame:
    """Swipes that bill nobody, with the nameless card holders they show; a swipe with no time,
    which belongs to each of ``periods``, once and with period NULL."""
    timed = F.col("day").isNotNull()
    blank = resolved.where(is_blank_name(F.col("first_name"), F.col("last_name")))
    return blank.where(timed | (F.col("period") == periods[0])).withColumn("period", F.when(timed, F.col("period")))


def batch_charges(resolved: DataFrame, static: dict, rules: BillingRules) -> DataFrame:
    """Billable charges of the swipes of one micro-batch, whose card holders are looked up."""
    named = resolved.where(~is_blank_name(F.col("first_name"), F.col("last_name")))
    rated = rating.match_tariffs(named, static["tariffs"], "inner").select(*rating.RATED_COLUMNS)
    rated = rating.apply_exemptions(rated, static["exempt_people"], rules)
    return rating.billable_charges(rating.by_diner(rated), rules)


def _run(stream: DataFrame, sink, out_dir: str, horizon: str | None) -> None:
    # Copies count once when the outputs are read; only a horizon needs state of its own.
    events = stream.where(F.col("device_sn").isNotNull())
    q = (
        (events if horizon is None else first_copies(events, horizon))
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)


def rating_stream(stream: DataFrame, static: dict, periods, out_dir: str,
                  rules: BillingRules = DEFAULT_RULES, horizon: str | None = None) -> None:
    """Run the continuous rating over everything that has landed.

    ``static`` holds the fixed ``people``, ``readers``, ``exempt_people`` and loaded
    ``tariffs``.  Progress lives in the checkpoint folder.  With ``horizon`` copies that
    arrive within that time are dropped before they are stored (see
    ``log_streams.first_copies``).
    """
    periods = normalize_periods(periods)

    def sink(batch: DataFrame, batch_id: int) -> None:
        resolved = rating.resolve_people(swipe_events(batch, static["readers"], periods), static["people"]).persist()
        write_batch(batch_charges(resolved, static, rules), os.path.join(out_dir, "charges"), batch_id)
        write_batch(unknown_swipes(resolved, periods), os.path.join(out_dir, "unknown"), batch_id)
        resolved.unpersist()

    _run(stream, sink, out_dir, horizon)


def unknown_card_stream(stream: DataFrame, readers: DataFrame, people: DataFrame, periods, out_dir: str,
                        horizon: str | None = None) -> None:
    """Only the unknown cards of ``rating_stream``, without tariffs or rating, for alerts
    while meals are served.  ``current_unknown_cards`` reads them."""
    periods = normalize_periods(periods)

    def sink(batch: DataFrame, batch_id: int) -> None:
        resolved = rating.resolve_people(swipe_events(batch, readers, periods), people)
        write_batch(unknown_swipes(resolved, periods), os.path.join(out_dir, "unknown"), batch_id)

    _run(stream, sink, out_dir, horizon)


def current_charges(spark: SparkSession, out_dir: str) -> DataFrame:
    """Charges so far: the repeat rule applied to the charges of all batches (with ``diet``
    and ``category``)."""
    charges = read_batches(spark, os.path.join(out_dir, "charges"))
    if charges is None:
        return spark.createDataFrame([], STREAM_ROW_SCHEMA)
    return rating.charged_rows(rating.by_diner(charges, tasks=tasks_for(charges))).select(*STREAM_ROW_COLUMNS)


def current_unknown_cards(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(spark, os.path.join(out_dir, "unknown"))
    if rows is None:
        return spark.createDataFrame([], UNKNOWN_SCHEMA)
    return distinct_rows(rows.drop("batch"), ["id"]).select(*[f.name for f in UNKNOWN_SCHEMA.fields])


STREAM_ROW_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DateType() if c == "period" else T.LongType() if c == "id"
                      else T.IntegerType() if c in ("day", "amount") else T.StringType())
        for c in STREAM_ROW_COLUMNS
    ]
)
UNKNOWN_SCHEMA = T.StructType(
    [
        T.StructField("period", T.DateType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hm", T.StringType()),
        T.StructField("card_no", T.StringType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("event_point_name", T.StringType()),
    ]
)
