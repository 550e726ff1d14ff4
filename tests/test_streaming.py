"""Streams over landed files give the batch results once everything has arrived."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from refectory import jobs
from refectory.operators import analytics, reports
from refectory.sources.log_lines import parse_export_lines
from refectory.sources.tables import ACCESS_LOG_SCHEMA, Inputs
from refectory.streaming import export_stream, rating_stream

PERIODS = jobs.default_periods()


def bag(df, cols=None):
    return Counter(map(tuple, (df.select(*cols) if cols else df).collect()))


@pytest.fixture(scope="module")
def landed(spark, sf0001):
    """The small log landed as three files in id order, the last one repeated."""
    root = tempfile.mkdtemp(prefix="refectory-landing-")
    log = Inputs(spark, sf0001).access_log
    lo, hi = log.agg(F.min("id"), F.max("id")).first()
    step = (hi - lo) // 3 + 1
    for b in range(3):
        part = log.where((F.col("id") >= lo + b * step) & (F.col("id") < lo + (b + 1) * step))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"b{b}"))
    log.where(F.col("id") >= lo + 2 * step).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "b3"))
    return root


def stream(spark, root):
    return (
        spark.readStream.schema(ACCESS_LOG_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(root)
    )


def test_rating_stream_equals_batch(spark, sf0001, landed):
    out = tempfile.mkdtemp(prefix="refectory-rating-")
    run = jobs.billing_run(spark, sf0001, "stream-batch")
    static = {"people": run.inputs.people, "readers": run.inputs.readers,
              "exempt_people": run.inputs.exempt_people, "tariffs": run.tariffs()}
    rating_stream.rating_stream(stream(spark, landed), static, PERIODS, out)
    charges = rating_stream.current_charges(spark, out)
    cols = rating_stream.STREAM_CHARGE_COLUMNS
    assert bag(charges, cols) == bag(run.charges(), cols)
    assert bag(analytics.daily_attendance(charges)) == bag(analytics.daily_attendance(run.charges()))
    # Copies count once without state for every id, and without a second store of the swipes.
    assert "state" not in os.listdir(os.path.join(out, "_checkpoint"))
    assert set(os.listdir(out)) == {"_checkpoint", "charges", "unknown"}
    unknown = rating_stream.current_unknown_cards(spark, out)
    batch = reports.unknown_cards(run.swipes(), run.inputs.people)
    timed = batch.where(F.col("day").isNotNull())
    assert bag(unknown.where(F.col("period").isNotNull())) == bag(timed)
    # A swipe with no time belongs to every period in batch, and streams once.
    untimed = batch.where(F.col("day").isNull())
    assert unknown.where(F.col("period").isNull()).count() * len(PERIODS) == untimed.count()
    alerts = tempfile.mkdtemp(prefix="refectory-alerts-")
    rating_stream.unknown_card_stream(stream(spark, landed), run.inputs.readers, run.inputs.people, PERIODS, alerts)
    assert unknown.count() > 0 and bag(rating_stream.current_unknown_cards(spark, alerts)) == bag(unknown)


def test_export_stream_equals_batch(spark, sf0001):
    root = tempfile.mkdtemp(prefix="refectory-export-")
    lines = Inputs(spark, sf0001).log_export
    lines.repartition("file_name").write.partitionBy("file_name").parquet(os.path.join(root, "in"))
    out = os.path.join(root, "out")
    export_stream.ingest_stream(export_stream.export_stream(spark, os.path.join(root, "in")), out)
    parsed, quarantine = parse_export_lines(lines)
    got = export_stream.read_ingested(spark, out)
    assert bag(got, parsed.columns) == bag(parsed)
    assert bag(export_stream.read_ingested(spark, out, "quarantine"), quarantine.columns) == bag(quarantine)


def test_export_stream_takes_small_files_together(spark):
    root = tempfile.mkdtemp(prefix="refectory-small-files-")
    # Lines made up for this test.
    lines = spark.range(12).selectExpr("concat('f', id) AS file_name", "1 AS line_no", "'x' AS line")
    lines.repartition(12, "file_name").write.partitionBy("file_name").parquet(os.path.join(root, "in"))
    for name, size, batches in [("together", export_stream.BATCH_BYTES, 1), ("apart", 1, 12)]:
        out = os.path.join(root, name)
        export_stream.ingest_stream(export_stream.export_stream(spark, os.path.join(root, "in"), size), out)
        assert export_stream.read_ingested(spark, out, "quarantine").count() == 12
        assert len([n for n in os.listdir(os.path.join(out, "quarantine")) if n.startswith("batch=")]) == batches
