"""Price sheets to tariffs.

A price sheet has one row per line and 15 positional text cells.  Data rows are the
lines whose day cell is an integer; every other line (headings, blanks, totals) is
skipped.  A sheet with any invalid cell is rejected as a whole, so its month is never
billed; the valid sheets become tariff rows: one per day, meal and dining reader,
with the window in minutes of the day and integer prices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refectory.functions.joins import bounded_broadcast
from refectory.functions.text import CLOCK_PATTERN, int_or_zero, is_int_text, trim_unicode
from refectory.rules import DEFAULT_RULES, BillingRules
from refectory.sources.tables import SHEET_CELLS

TARIFF_COLUMNS = [
    "period", "line_no", "day", "dow", "repeatable", "charge_youth", "income", "meal",
    "start_min", "finish_min", "device_name", "event_point_name", "price", "veg_price",
    "special_price",
]
REJECT_COLUMNS = ["period", "line_no", "reason", "value"]
TARIFF_SCHEMA = T.StructType(
    [T.StructField("period", T.DateType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.IntegerType()) for c in ["day", "dow"]]
    + [T.StructField(c, T.BooleanType()) for c in ["repeatable", "charge_youth"]]
    + [T.StructField(c, T.StringType()) for c in ["income", "meal"]]
    + [T.StructField(c, T.IntegerType()) for c in ["start_min", "finish_min"]]
    + [T.StructField(c, T.StringType()) for c in ["device_name", "event_point_name"]]
    + [T.StructField(c, T.IntegerType()) for c in ["price", "veg_price", "special_price"]]
)


def sheet_data_rows(sheet: DataFrame) -> DataFrame:
    """Data rows of the sheets, with NULL cells read as empty text."""
    cells = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in SHEET_CELLS]
    return sheet.select("period", "line_no", *cells).where(is_int_text(F.col("day_raw")))


def reader_targets(readers: DataFrame) -> DataFrame:
    """(alias, device_name, event_point_name) of each alias and of its mirror reader.

    Tariffs of an alias with a ``mirror_alias`` also apply to the mirror's reader; the
    mirror is one-way.
    """
    own = readers.select("alias", "device_name", "event_point_name")
    mirror = (
        readers.where(F.col("mirror_alias").isNotNull())
        .select("alias", F.col("mirror_alias").alias("target"))
        .join(readers.select(F.col("alias").alias("target"), "device_name", "event_point_name"), "target")
        .select("alias", "device_name", "event_point_name")
    )
    return own.unionByName(mirror)


def _reader_tokens(rows: DataFrame) -> DataFrame:
    """One row per non-empty ';'-separated token of the readers cell, in order."""
    return (
        rows.select("*", F.posexplode(F.split(F.col("readers_raw"), ";", -1)).alias("token_no", "token"))
        .where(F.col("token") != "")
        .withColumn("alias", trim_unicode(F.col("token")))
    )


def _hours_valid(hours: Column) -> Column:
    parts = F.split(hours, "-", -1)
    return (
        (F.size(parts) >= 2)
        & F.get(parts, 0).rlike(CLOCK_PATTERN)
        & F.get(parts, 1).rlike(CLOCK_PATTERN)
    )


def tariff_rejects(sheet: DataFrame, readers: DataFrame, rules: BillingRules = DEFAULT_RULES) -> DataFrame:
    """Every invalid cell of the data rows, as (period, line_no, reason, value).

    Reasons: 'weekday', 'repeat', 'youth', 'hours' (window not two H:MM or H.MM
    clock parts) and 'reader' (a non-empty alias token that names no reader; the
    value is the untrimmed token).  A valid but wrong weekday is not a reject.
    """
    rows = sheet_data_rows(sheet)
    flags = [rules.yes_token, rules.no_token]
    checks = [
        ("weekday", ~F.col("weekday_raw").isin(list(rules.weekday_tokens)), "weekday_raw"),
        ("repeat", ~F.col("repeat_raw").isin(flags), "repeat_raw"),
        ("youth", ~F.col("youth_raw").isin(flags), "youth_raw"),
        ("hours", ~_hours_valid(F.col("hours_raw")), "hours_raw"),
    ]
    problems = F.array_compact(
        F.array(*[F.when(cond, F.struct(F.lit(r).alias("reason"), F.col(c).alias("value"))) for r, cond, c in checks])
    )
    cell_rejects = rows.select("period", "line_no", F.explode(problems).alias("p")).select(
        "period", "line_no", "p.reason", "p.value"
    )
    aliases = bounded_broadcast(readers.select("alias").distinct())
    reader_rejects = (
        _reader_tokens(rows.select("period", "line_no", "readers_raw"))
        .join(aliases, "alias", "left_anti")
        .select("period", "line_no", F.lit("reader").alias("reason"), F.col("token").alias("value"))
    )
    return cell_rejects.unionByName(reader_rejects)


def _clock_minutes(part: Column) -> Column:
    hm = F.split(F.replace(part, F.lit("."), F.lit(":")), ":", -1)
    return (F.get(hm, 0).try_cast("int") * 60 + F.get(hm, 1).try_cast("int")).cast("int")


def _clean_label(c: Column, rules: BillingRules) -> Column:
    return trim_unicode(F.replace(c, F.lit(rules.apostrophe), F.lit(rules.geresh)))


def normalize_tariffs(rows: DataFrame, readers: DataFrame, rules: BillingRules = DEFAULT_RULES) -> DataFrame:
    """Decode valid data rows into tariff rows (no validation; see ``tariff_rejects``)."""
    dow = F.array_position(F.array(*[F.lit(t) for t in rules.weekday_tokens]), F.col("weekday_raw")) - 1
    meal = _clean_label(F.col("meal_raw"), rules)
    income = _clean_label(F.col("income_raw"), rules)
    hours = F.split(F.col("hours_raw"), "-", -1)
    decoded = rows.select(
        "period",
        "line_no",
        F.col("day_raw").try_cast("int").alias("day"),
        dow.cast("int").alias("dow"),
        (F.col("repeat_raw") == rules.yes_token).alias("repeatable"),
        (F.col("youth_raw") == rules.yes_token).alias("charge_youth"),
        F.when(income == "", meal).otherwise(income).alias("income"),
        meal.alias("meal"),
        _clock_minutes(F.get(hours, 0)).alias("start_min"),
        _clock_minutes(F.get(hours, 1)).alias("finish_min"),
        "readers_raw",
        int_or_zero(F.col("price_raw")).alias("price"),
        int_or_zero(F.col("veg_raw")).alias("veg_price"),
        int_or_zero(F.col("special_raw")).alias("special_price"),
    )
    targets = bounded_broadcast(reader_targets(readers))
    return _reader_tokens(decoded).join(targets, "alias").select(*TARIFF_COLUMNS)


def load_tariffs(sheet: DataFrame, readers: DataFrame, rules: BillingRules = DEFAULT_RULES,
                 rejects: DataFrame | None = None) -> DataFrame:
    """Tariff rows of every period whose sheet has no reject.

    ``rejects`` may be passed when already computed (or stored) to avoid redoing it.
    """
    if rejects is None:
        rejects = tariff_rejects(sheet, readers, rules)
    # At most one row per month: a bounded broadcast.
    rejected = F.broadcast(rejects.select("period").distinct())
    rows = sheet_data_rows(sheet).join(rejected, "period", "left_anti")
    return normalize_tariffs(rows, readers, rules)
