"""Ingest export files as they land: parse with the fixed grammar, quarantine bad lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refectory.sources.log_lines import QUARANTINE_COLUMNS, split_export_lines
from refectory.sources.tables import ACCESS_LOG_COLUMNS
from refectory.streaming.batches import read_batches, run_available, write_batch

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


# What one micro-batch takes in, unless its first file is larger.
BATCH_BYTES = 1 << 30


def export_stream(spark: SparkSession, landing: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Landed export lines ``(file_name, line_no, line)`` as a file stream.

    A micro-batch takes whole files of up to ``batch_bytes`` together, so a backlog of many
    small files needs few batches.

    The file source records every file it has read in the checkpoint, so a file that
    is seen again is not processed twice.
    """
    return (
        spark.readStream.schema(EXPORT_LINE_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(landing)
    )


def ingest_stream(stream: DataFrame, out_dir: str) -> None:
    """Parse each micro-batch; parsed rows and quarantined lines are stored per batch."""
    parsed_cols = ["file_name", "line_no", *ACCESS_LOG_COLUMNS]

    def sink(batch: DataFrame, batch_id: int) -> None:
        x = split_export_lines(batch).persist()
        write_batch(x.where(F.col("reason").isNull()).select(*parsed_cols), os.path.join(out_dir, "parsed"), batch_id)
        write_batch(
            x.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS), os.path.join(out_dir, "quarantine"),
            batch_id,
        )
        x.unpersist()

    q = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)


def read_ingested(spark: SparkSession, out_dir: str, table: str = "parsed") -> DataFrame | None:
    rows = read_batches(spark, os.path.join(out_dir, table))
    return None if rows is None else rows.drop("batch")
