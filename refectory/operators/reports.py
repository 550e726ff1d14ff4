"""The five monthly reports and the card-holder listings.

Each report is a DataFrame with ``period`` first; ``sources.reports.write_report``
writes one output per period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refectory.functions.joins import bounded_broadcast
from refectory.functions.periods import assign_periods
from refectory.functions.text import is_blank_name
from refectory.operators.rating import amount_due, resolve_people
from refectory.rules import DEFAULT_RULES, BillingRules

PAIR = ["device_name", "event_point_name"]
STATEMENT_COLUMNS = [
    "period", "first_name", "last_name", "phone", "account", "income", "meal", "note", "amount",
    "date", "vegetarian", "credential", "reader", "hm",
]
STATEMENT_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DateType() if c in ("period", "date") else T.IntegerType() if c == "amount" else T.StringType())
        for c in STATEMENT_COLUMNS
    ]
)


def reader_labels(readers: DataFrame) -> DataFrame:
    """One display label per exact reader pair (NULL when the catalogue has none)."""
    return readers.groupBy(*PAIR).agg(F.min("label").alias("label"))


def statement_lines(charges: DataFrame, readers: DataFrame, rules: BillingRules = DEFAULT_RULES) -> DataFrame:
    """Statement columns of each charge, unordered."""
    labels = bounded_broadcast(reader_labels(readers))
    c = F.col
    return charges.join(labels, PAIR, "left").select(
        "period",
        "first_name",
        "last_name",
        F.lit("").alias("phone"),
        "account",
        "income",
        "meal",
        F.lit("").alias("note"),
        c("amount").cast("int").alias("amount"),
        F.make_date(F.year("period"), F.month("period"), c("day")).alias("date"),
        F.when(c("diet") == rules.vegetarian_code, F.lit(rules.yes_marker)).otherwise(F.lit("")).alias("vegetarian"),
        F.concat(c("pin"), F.lit(","), c("card_no")).alias("credential"),
        c("label").alias("reader"),
        "hm",
    )


def order_statement(df: DataFrame) -> DataFrame:
    """Period, account, last name, first name, date; NULLs last, binary text order."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in ["period", "account", "last_name", "first_name", "date"]])


def billing_statement(charges: DataFrame, readers: DataFrame, rules: BillingRules = DEFAULT_RULES) -> DataFrame:
    """Itemised statement: one priced line per billable charge, in statement order."""
    return order_statement(statement_lines(charges, readers, rules))


def meal_totals(charges: DataFrame, rules: BillingRules = DEFAULT_RULES, special: bool = False) -> DataFrame:
    """Count and value of charged meals by meal and day, with one subtotal per meal.

    The value uses the vegetarian and standard prices only (``special=False``), so it
    can exceed the statement.  Detail and subtotal rows come from one grouping-sets
    aggregation (one pass over the charges); there is no grand total.  Days sort as
    text, so '10' precedes '2'.
    """
    value = amount_due(rules, special=special)
    agg = charges.select("period", "meal", F.col("day").cast("string").alias("day"), value.alias("v")).groupingSets(
        [["period", "meal", "day"], ["period", "meal"]], "period", "meal", "day"
    ).agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("v").cast("long").alias("sum"),
        F.grouping("day").alias("is_total"),
    )
    out = agg.select(
        "period",
        "meal",
        F.when(F.col("is_total") == 1, F.lit(rules.meal_total_day)).otherwise(F.col("day")).alias("day"),
        F.col("count").cast("long").alias("count"),
        "sum",
        "is_total",
    )
    return out.orderBy(
        F.col("period").asc_nulls_last(), F.col("meal").asc_nulls_last(), "is_total", F.col("day").asc_nulls_last()
    ).drop("is_total")


def account_totals(charges: DataFrame, rules: BillingRules = DEFAULT_RULES) -> DataFrame:
    """What each account owes per income category, with one total per income.

    A NULL account and an empty account are separate groups; totals are told apart
    by ``grouping()``, not by the account value.
    """
    agg = charges.select("period", "income", "account", "amount").groupingSets(
        [["period", "income", "account"], ["period", "income"]], "period", "income", "account"
    ).agg(F.sum("amount").cast("long").alias("amount"), F.grouping("account").alias("is_total"))
    total = F.col("is_total") == 1
    out = agg.select(
        "period",
        F.when(total, F.lit(rules.total_marker)).otherwise(F.lit("")).alias("marker"),
        "income",
        F.when(total, F.lit("")).otherwise(F.col("account")).alias("account"),
        "amount",
        "is_total",
    )
    return out.orderBy(
        F.col("period").asc_nulls_last(), F.col("income").asc_nulls_last(), "is_total", F.col("account").asc_nulls_last()
    ).drop("is_total")


def reader_usage(log: DataFrame, readers: DataFrame, periods, no_fallback_devices=()) -> DataFrame:
    """Raw log events per dining reader and label, per period.

    The month's raw rows count: no serial test, no de-duplication.  Controller and
    reader are each tested against the catalogue separately, so cross pairs count
    too.  A pair without a catalogue label shows 'controller--reader', except on
    controllers in ``no_fallback_devices``, whose unlisted pairs get a NULL label and
    so a count of 0.
    """
    devices = bounded_broadcast(readers.select("device_name").distinct())
    points = bounded_broadcast(readers.select("event_point_name").distinct())
    labels = bounded_broadcast(reader_labels(readers))
    rows = (
        assign_periods(log.select("time", *PAIR), periods)
        .join(devices, "device_name", "left_semi")
        .join(points, "event_point_name", "left_semi")
        .join(labels, PAIR, "left")
    )
    fallback = F.concat(F.col("device_name"), F.lit("--"), F.col("event_point_name"))
    if no_fallback_devices:
        fallback = F.when(~F.col("device_name").isin(list(no_fallback_devices)), fallback)
    label = F.coalesce(F.col("label"), fallback)
    return (
        rows.select("period", label.alias("label"), *PAIR)
        .groupBy("period", "label", *PAIR)
        .agg(F.count("label").alias("count"))
        .select("period", "count", "label", *PAIR)
    )


def unknown_cards(swipes: DataFrame, people: DataFrame) -> DataFrame:
    """Swipes that bill nobody: no card holder matches, or the holder has no name.

    One row per unmatched swipe and one per match to a blank-named holder, so
    repeats are kept.  Tariffs play no part.
    """
    resolved = resolve_people(swipes, people, "left")
    return resolved.where(is_blank_name(F.col("first_name"), F.col("last_name"))).select(
        "period", "day", "hm", "card_no", *PAIR
    )


def roster(people: DataFrame, rules: BillingRules = DEFAULT_RULES) -> DataFrame:
    """Card-holder roster with vegetarian and standing-order markers; codes compare exactly."""
    yes, blank = F.lit(rules.yes_marker), F.lit("")
    return people.select(
        "first_name",
        "last_name",
        "account",
        F.when(F.col("diet") == rules.vegetarian_code, yes).otherwise(blank).alias("vegetarian"),
        F.when(F.col("plan") == rules.standing_order_code, yes).otherwise(blank).alias("standing_order"),
        "card",
    )


def group_roster(people: DataFrame, members: DataFrame, group_id: int) -> DataFrame:
    """Names of the card holders in one access group (repeated memberships count once)."""
    ids = members.where((F.col("group_id") == group_id) & F.col("user_id").isNotNull()).select("user_id")
    return people.join(ids, "user_id", "left_semi").select("first_name", "last_name")


def account_cost_centres(people: DataFrame, lookup: DataFrame) -> DataFrame:
    """Cost centre of each account: the lookup row with the smallest row number whose
    key equals the account ignoring letter case (no trimming; NULL keys never match)."""
    first = (
        lookup.where(F.col("lookup_key").isNotNull())
        .groupBy(F.lower("lookup_key").alias("key"))
        .agg(F.min(F.struct("row_no", "lookup_value")).alias("m"))
        .select("key", F.col("m.lookup_value").alias("cost_centre"))
    )
    accounts = people.where(F.col("account").isNotNull()).select("account").distinct()
    return accounts.join(first, F.lower(F.col("account")) == F.col("key"), "left").select("account", "cost_centre")


def cost_centre_totals(charges: DataFrame, lookup: DataFrame) -> DataFrame:
    """Charges and amount per period, cost centre and income category.  Charges whose
    account has no cost centre are kept under NULL."""
    by_account = charges.groupBy("period", "account", "income").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("due"))
    centres = bounded_broadcast(account_cost_centres(charges, lookup))
    return by_account.join(centres, "account", "left").groupBy("period", "cost_centre", "income").agg(
        F.sum("n").alias("charges"), F.sum("due").alias("amount")
    )


def billing_identity_impact(charges: DataFrame, by_holder: DataFrame) -> DataFrame:
    """What each account owes when a meal is charged once per full name (``charges``) and
    once per card holder (``by_holder``), and the difference."""
    name, holder = (df.select("period", "account", "amount", F.lit(h).alias("h")) for df, h in ((charges, False), (by_holder, True)))
    total = lambda of: F.coalesce(F.sum(F.when(of, F.col("amount"))), F.lit(0).cast("long"))
    return (
        name.unionByName(holder)
        .groupBy("period", "account")
        .agg(
            F.count_if(~F.col("h")).alias("charges"),
            total(~F.col("h")).alias("amount"),
            F.count_if("h").alias("holder_charges"),
            total(F.col("h")).alias("holder_amount"),
        )
        .withColumn("extra_amount", F.col("holder_amount") - F.col("amount"))
    )


BILL_LINE = ["period", "day", "first_name", "last_name", "account", "income", "meal", "amount"]


def billing_corrections(old: DataFrame, new: DataFrame) -> DataFrame:
    """Bill lines that occur more or less often in the ``new`` charges than in the ``old``.

    ``charges`` is the change in number and ``correction`` the change in amount; a charge
    that only moved to another swipe, reader or minute cancels out.
    """
    signed = old.select(*BILL_LINE, F.lit(-1).alias("n")).unionByName(new.select(*BILL_LINE, F.lit(1).alias("n")))
    changed = signed.groupBy(*BILL_LINE).agg(F.sum("n").alias("charges")).where("charges != 0")
    return changed.withColumn("correction", F.col("charges") * F.col("amount"))


def reader_label_gaps(charges: DataFrame, readers: DataFrame) -> DataFrame:
    """Charges at dining readers that have no display label, per period and reader:
    the statement lines whose reader column stays blank, and their amount."""
    unlabelled = bounded_broadcast(reader_labels(readers).where(F.col("label").isNull()).select(*PAIR))
    return (
        charges.join(unlabelled, PAIR, "left_semi")
        .groupBy("period", *PAIR)
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("long").alias("amount"))
    )
