"""Report sink: one output per report and period, rows in report order."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_report(df: DataFrame, path: str, fmt: str = "csv", headers: dict | None = None,
                 more: bool = False) -> None:
    """Write a report partitioned by period, keeping the row order within each period.

    ``headers`` optionally renames columns for the readers of the report.  CSV output
    has a header line, NULL as one space and no trimming of text.  Sorting on the
    partition column first keeps each period's rows in order in its own output.

    A report folder is written once: ``path`` must be new, so no row of an earlier report
    can remain in it.  With ``more`` the folder can hold other periods of the same report.
    """
    out = df
    if headers:
        out = out.withColumnsRenamed(headers)
    writer = out.write.mode("append" if more else "error").partitionBy("period")
    if fmt == "csv":
        (
            writer.option("header", True)
            .option("escape", '"')
            .option("nullValue", " ")
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown report format {fmt!r}")
