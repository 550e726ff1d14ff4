"""Input tables of the billing job and their schemas.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  Readers select the
columns the billing uses, so Parquet prunes the rest at the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCESS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), nullable=False),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("pin", T.StringType()),
        T.StructField("card_no", T.StringType()),
        T.StructField("device_id", T.IntegerType()),
        T.StructField("device_sn", T.StringType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("event_point_name", T.StringType()),
    ]
)
ACCESS_LOG_COLUMNS = [f.name for f in ACCESS_LOG_SCHEMA.fields]

# The card-holder table in the order of its export; the billing reads PEOPLE_COLUMNS.
PEOPLE_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType(), nullable=False)]
    + [
        T.StructField(name, T.StringType())
        for name in ["badge", "card", "first_name", "last_name", "account", "diet", "category", "plan", "gender"]
    ]
    + [T.StructField("birthday", T.DateType()), T.StructField("identity_card", T.StringType())]
)
PEOPLE_COLUMNS = [
    "user_id", "badge", "card", "first_name", "last_name", "account", "diet", "category", "plan",
]
SHEET_CELLS = [
    "day_raw", "weekday_raw", "repeat_raw", "youth_raw", "income_raw", "meal_raw",
    "hours_raw", "readers_raw", "price_raw", "veg_raw", "special_raw",
]
TARIFF_SHEET_COLUMNS = ["period", "line_no"] + SHEET_CELLS
READERS_COLUMNS = ["alias", "device_name", "event_point_name", "label", "mirror_alias"]
EXEMPT_COLUMNS = ["first_name", "last_name"]
LOG_EXPORT_COLUMNS = ["file_name", "line_no", "line"]
GROUP_MEMBERS_COLUMNS = ["id", "group_id", "user_id"]
ACCOUNT_LOOKUP_COLUMNS = ["row_no", "lookup_key", "lookup_value"]

TABLE_COLUMNS = {
    "access_log": ACCESS_LOG_COLUMNS,
    "people": PEOPLE_COLUMNS,
    "tariff_sheet": TARIFF_SHEET_COLUMNS,
    "readers": READERS_COLUMNS,
    "exempt_people": EXEMPT_COLUMNS,
    "log_export": LOG_EXPORT_COLUMNS,
    "group_members": GROUP_MEMBERS_COLUMNS,
    "account_lookup": ACCOUNT_LOOKUP_COLUMNS,
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, columns=None) -> DataFrame:
    """Read one input table, projected to the columns the billing reads."""
    cols = list(columns or TABLE_COLUMNS[name])
    return spark.read.parquet(table_path(base, name)).select(*cols)


@dataclass
class Inputs:
    """The input tables of one billing run, read lazily from one folder.

    ``overrides`` replaces a table by a DataFrame (for example a merged log).
    """

    spark: SparkSession
    base: str
    overrides: dict = field(default_factory=dict)

    def table(self, name: str, columns=None) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name].select(*(columns or TABLE_COLUMNS[name]))
        return read_table(self.spark, self.base, name, columns)

    def with_table(self, name: str, df: DataFrame) -> "Inputs":
        return Inputs(self.spark, self.base, {**self.overrides, name: df})

    @property
    def access_log(self) -> DataFrame:
        return self.table("access_log")

    @property
    def people(self) -> DataFrame:
        return self.table("people")

    @property
    def tariff_sheet(self) -> DataFrame:
        return self.table("tariff_sheet")

    @property
    def readers(self) -> DataFrame:
        return self.table("readers")

    @property
    def exempt_people(self) -> DataFrame:
        return self.table("exempt_people")

    @property
    def log_export(self) -> DataFrame:
        return self.table("log_export")

    @property
    def group_members(self) -> DataFrame:
        return self.table("group_members")

    @property
    def account_lookup(self) -> DataFrame:
        return self.table("account_lookup")
