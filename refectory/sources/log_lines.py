"""Parse raw access-log export lines with a fixed schema.

An export line is headerless CSV with eight fields::

    id,"dd-MM-yyyy HH:mm:ss","pin","card_no",device_id,"device_sn","device_name","event_point_name"

A field is either unquoted and free of double quotes, or wholly enclosed in double
quotes with inner quotes doubled.  An empty unquoted field is NULL and an empty
quoted field is the empty string; text is kept byte for byte.  The whole line is
matched by one anchored regular expression, so a stray quote or a wrong field count
can never shift the fields.  Every line that does not parse goes to a quarantine with
a reason, so parsed plus quarantined always equals the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refectory.sources.records import numbered_lines
from refectory.sources.tables import ACCESS_LOG_COLUMNS

# One field: quoted with doubled inner quotes, or unquoted without quotes and commas.
# Possessive quantifiers keep the match linear on long or malformed lines.
FIELD = r'"(?:[^"]|"")*+"|[^",]*+'
LINE_PATTERN = r"\A(" + r"),(".join([FIELD] * 8) + r")\z"
INT_PATTERN = r"\A[+-]?[0-9]+\z"
TIME_PATTERN = r'\A"([0-9]{2})-([0-9]{2})-([0-9]{4}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])"\z'

REASONS = ["empty_line", "field_layout", "bad_id", "bad_time", "bad_device_id"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]
CHECKED_COLUMNS = QUARANTINE_COLUMNS + ACCESS_LOG_COLUMNS


def _text(raw: Column) -> Column:
    """Value of a text field: unquoted empty is NULL, quoted is unescaped."""
    quoted = raw.startswith('"')
    inner = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).when(raw == "", F.lit(None).cast("string")).otherwise(raw)


def _time(raw: Column) -> Column:
    part = [F.regexp_extract(raw, TIME_PATTERN, i).cast("int") for i in range(1, 7)]
    return F.when(
        raw.rlike(TIME_PATTERN),
        F.try_make_timestamp_ntz(part[2], part[1], part[0], part[3], part[4], part[5]),
    )


def split_export_lines(lines: DataFrame) -> DataFrame:
    """Raw fields ``f1``..``f8`` and typed values of each line, plus ``reason`` (NULL
    when the line parses)."""
    line = F.col("line")
    ok = line.rlike(LINE_PATTERN)
    raw = {f"f{i}": F.when(ok, F.regexp_extract(line, LINE_PATTERN, i)) for i in range(1, 9)}
    x = lines.withColumns(raw)
    c = F.col
    id_ok = c("f1").rlike(INT_PATTERN) & c("f1").try_cast("bigint").isNotNull()
    time_val = _time(c("f2"))
    time_ok = (c("f2") == "") | time_val.isNotNull()
    dev_ok = (c("f5") == "") | (c("f5").rlike(INT_PATTERN) & c("f5").try_cast("int").isNotNull())
    reason = (
        F.when(line == "", F.lit("empty_line"))
        .when(~ok, F.lit("field_layout"))
        .when(~id_ok, F.lit("bad_id"))
        .when(~time_ok, F.lit("bad_time"))
        .when(~dev_ok, F.lit("bad_device_id"))
    )
    return x.select(
        "*",
        reason.alias("reason"),
        c("f1").try_cast("bigint").alias("id"),
        F.when(c("f2") != "", time_val).alias("time"),
        _text(c("f3")).alias("pin"),
        _text(c("f4")).alias("card_no"),
        F.when(c("f5") != "", c("f5").try_cast("int")).alias("device_id"),
        _text(c("f6")).alias("device_sn"),
        _text(c("f7")).alias("device_name"),
        _text(c("f8")).alias("event_point_name"),
    )


def parse_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, quarantine) of raw export lines ``(file_name, line_no, line)``."""
    return parsed_and_rejected(split_export_lines(lines))


def parsed_and_rejected(x: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two parts of lines checked by ``split_export_lines``; store those first when both
    parts are needed, so that every line is parsed once."""
    parsed = x.where(F.col("reason").isNull()).select("file_name", "line_no", *ACCESS_LOG_COLUMNS)
    quarantine = x.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return parsed, quarantine


def read_export_files(spark, path: str) -> DataFrame:
    """Export files as ``(file_name, line_no, line)`` with exact line numbers; a large file
    is read by many tasks."""
    name = F.element_at(F.split("file", "/"), -1).alias("file_name")
    return numbered_lines(spark, path).select(name, F.col("line_no").cast("int"), "line")
