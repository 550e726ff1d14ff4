"""Analytics over billable charges: attendance, account movements, finance views.

All of these aggregate the stored charges; none needs more than one shuffle of
them.  Skewed identities (a shared guest pass, the group of half-named holders)
only ever meet hash aggregation with map-side partial aggregation, or a top-k
window that Spark limits per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refectory.functions.text import identity
from refectory.operators.rating import repeated_at_meal
from refectory.rules import DEFAULT_RULES, BillingRules


def identity_col() -> Column:
    return identity(F.col("first_name"), F.col("last_name"))


def periods_frame(spark: SparkSession, periods) -> DataFrame:
    """A one-column DataFrame of periods (a handful of months)."""
    return spark.createDataFrame([(p,) for p in periods], "period date")


def daily_attendance(charges: DataFrame, rules: BillingRules = DEFAULT_RULES) -> DataFrame:
    """Per (period, day, meal): charged rows, distinct named diners, vegetarian and youth rows."""
    return charges.groupBy("period", "day", "meal").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(identity_col()).alias("diners"),
        F.count(F.when(F.col("diet") == rules.vegetarian_code, 1)).alias("vegetarian"),
        F.count(F.when(F.col("category") == rules.youth_code, 1)).alias("youth"),
    )


def approx_distinct_diners(charges: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct named diners per (period, day, meal).

    Uses mergeable DataSketches HLL sketches: small groups are counted from a list
    of hashed coupons (practically exact), large ones with about 0.8% standard
    error at ``lg_config_k=14``.  Sketches are built map-side and merged, so a busy
    group never gathers its identities in one place.
    """
    sketch = F.hll_sketch_agg(identity_col(), lg_config_k)
    return charges.groupBy("period", "day", "meal").agg(
        F.hll_sketch_estimate(sketch).cast("long").alias("diners_est")
    )


def approx_swipe_minute_quantiles(charges: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the charged minute per (period, meal).

    ``percentile_approx`` returns values that occur in the group; its rank error is at
    most n / ``accuracy``.
    """
    q = F.percentile_approx("minute", [0.5, 0.9], accuracy)
    return (
        charges.where(F.col("minute").isNotNull())
        .groupBy("period", "meal")
        .agg(q.alias("q"))
        .select("period", "meal", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


def person_period_meals(charges: DataFrame) -> DataFrame:
    """Meals, amount and dining days of each billing identity per period."""
    return charges.groupBy("period", identity_col().alias("identity")).agg(
        F.count(F.lit(1)).alias("meals"),
        F.sum("amount").cast("long").alias("amount"),
        F.count_distinct("day").alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def top_diners(charges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent named diners per period; ties at the boundary are kept.

    ``rank() <= k`` is planned as a per-partition group limit before the shuffle.
    """
    meals = (
        charges.where(identity_col().isNotNull())
        .groupBy("period", identity_col().alias("identity"))
        .agg(F.count(F.lit(1)).alias("meals"))
    )
    w = Window.partitionBy("period").orderBy(F.col("meals").desc())
    return meals.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def vegetarian_share(charges: DataFrame, rules: BillingRules = DEFAULT_RULES) -> DataFrame:
    """Share of charged rows at the vegetarian price per (period, meal)."""
    out = charges.groupBy("period", "meal").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("diet") == rules.vegetarian_code, 1)).alias("veg_rows"),
    )
    return out.withColumn("share", (F.col("veg_rows") / F.col("rows")).cast("double"))


def weekday_meal_profile(attendance: DataFrame) -> DataFrame:
    """Average and peak charged rows per weekday (0 = Sunday) and meal."""
    date = F.make_date(F.year("period"), F.month("period"), F.col("day"))
    return (
        attendance.withColumn("dow", (F.dayofweek(date) - 1).cast("int"))
        .groupBy("dow", "meal")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("rows").cast("double").alias("avg_rows"),
            F.max("rows").alias("max_rows"),
        )
    )


def account_amounts(charges: DataFrame) -> DataFrame:
    """Amount per (account, period); a NULL account is its own account."""
    return charges.groupBy("account", "period").agg(F.sum("amount").cast("long").alias("amount"))


def account_running_totals(charges: DataFrame) -> DataFrame:
    """Monthly and cumulative amount of each account.

    The window runs over one row per (account, period), so a busy account adds at
    most one row per month to its partition.
    """
    w = Window.partitionBy("account").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return account_amounts(charges).withColumn("running_amount", F.sum("amount").over(w).cast("long"))


def account_change_vs_previous(charges: DataFrame) -> DataFrame:
    """Amount, the amount of the calendar month before (0 if none) and the change."""
    w = Window.partitionBy("account").orderBy("period")
    amounts = account_amounts(charges)
    prev_period = F.lag("period").over(w)
    prev_amount = F.lag("amount").over(w)
    out = amounts.withColumn(
        "prev_amount",
        F.when(prev_period == F.add_months(F.col("period"), -1), prev_amount).otherwise(F.lit(0)).cast("long"),
    )
    return out.withColumn("change", (F.col("amount") - F.col("prev_amount")).cast("long"))


def account_year_totals(charges: DataFrame) -> DataFrame:
    """Yearly amounts per account and income, with account and year subtotals.

    level 0: (year, account, income); level 1: (year, account); level 2: year.
    One grouping-sets pass; ``level`` tells subtotals from NULL values.
    """
    agg = (
        charges.select(F.year("period").cast("int").alias("year"), "account", "income", "amount")
        .groupingSets([["year", "account", "income"], ["year", "account"], ["year"]], "year", "account", "income")
        .agg(
            F.sum("amount").cast("long").alias("amount"),
            (F.grouping("account") + F.grouping("income")).cast("int").alias("level"),
        )
    )
    return agg.select("year", "account", "income", "level", "amount")


def income_period_pivot(charges: DataFrame, periods) -> DataFrame:
    """Income categories by month: one ``pYYYY_MM`` column per period plus a total.

    The pivot values are listed up front, so Spark needs no extra pass to find them
    and every month has its column even when it has no charge.
    """
    names = [f"p{p.year:04d}_{p.month:02d}" for p in periods]
    key = F.date_format(F.col("period"), "'p'yyyy_MM")
    wide = (
        charges.select("income", key.alias("pkey"), "amount")
        .groupBy("income")
        .pivot("pkey", names)
        .agg(F.sum("amount").cast("long"))
    )
    total = F.lit(0).cast("long")
    for n in names:
        total = total + F.coalesce(F.col(n), F.lit(0))
    return wide.select("income", *names, total.cast("long").alias("total"))


def diners_by_period(charges: DataFrame) -> DataFrame:
    return charges.where(identity_col().isNotNull()).select("period", identity_col().alias("identity")).distinct()


def diner_retention(charges: DataFrame, billed) -> DataFrame:
    """Per billed period except the last: diners, those back next month, and newcomers.

    ``billed`` is the list of billed periods; the next month is the next calendar
    month, whether billed or not.
    """
    billed = sorted(billed)
    diners = diners_by_period(charges)
    nxt = diners.select(F.add_months("period", -1).alias("period"), "identity", F.lit(True).alias("next"))
    cur = diners.select("period", "identity", F.lit(True).alias("cur"))
    counts = cur.join(nxt, ["period", "identity"], "full").groupBy("period").agg(
        F.count(F.when(F.col("cur"), 1)).alias("diners"),
        F.count(F.when(F.col("cur") & F.col("next"), 1)).alias("returning"),
        F.count(F.when(F.col("next") & F.col("cur").isNull(), 1)).alias("new_next"),
    )
    keep = periods_frame(charges.sparkSession, billed[:-1])
    return keep.join(counts, "period", "left").select(
        "period",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["diners", "returning", "new_next"]],
    )


def idle_accounts(charges: DataFrame, people: DataFrame, billed) -> DataFrame:
    """Per billed period, accounts with card holders but no charge that month."""
    wanted = F.array(*[F.lit(p) for p in billed]) if billed else F.array().cast("array<date>")
    holders = (
        people.where(F.col("account").isNotNull() & (F.col("account") != ""))
        .groupBy("account")
        .agg(F.count(F.lit(1)).alias("holders"))
    )
    charged = charges.where(F.col("account").isNotNull()).select("period", "account").distinct()
    return (
        holders.select(F.explode(wanted).alias("period"), "account", "holders")
        .join(charged, ["period", "account"], "left_anti")
        .select("period", "account", "holders")
    )


def statement_reconciliation(statement: DataFrame, accounts: DataFrame, meals: DataFrame,
                             billed_periods: DataFrame, rules: BillingRules = DEFAULT_RULES) -> DataFrame:
    """Per billed period: totals of the statement, the account totals and the meal totals,
    and the gap the special price opens between meal totals and the statement."""
    st = statement.groupBy("period").agg(F.sum("amount").cast("long").alias("statement_total"))
    ac = accounts.where(F.col("marker") == "").groupBy("period").agg(F.sum("amount").cast("long").alias("account_total"))
    ml = meals.where(F.col("day") == rules.meal_total_day).groupBy("period").agg(
        F.sum("sum").cast("long").alias("meal_total")
    )
    out = billed_periods.join(st, "period", "left").join(ac, "period", "left").join(ml, "period", "left")
    z = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["statement_total", "account_total", "meal_total"]]
    out = out.select("period", *z)
    return out.withColumn("special_gap", (F.col("meal_total") - F.col("statement_total")).cast("long"))


def repeat_swipes(rated: DataFrame) -> DataFrame:
    """Second and later swipes at once-only meals, which the repeat rule leaves uncharged."""
    return repeated_at_meal(rated).select("period", "id", "first_name", "last_name", "day", "meal", "hm")


def unpriced_swipes(rated: DataFrame) -> DataFrame:
    """Rated rows of named, billable people that match no tariff window."""
    return rated.where(F.col("meal").isNull()).select(
        "period", "id", "first_name", "last_name", "account", "device_name", "event_point_name", "dow", "day", "hm"
    )


def sample_charges(charges: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample of charge rows, reproducible for equal inputs and seed.

    Each row is kept when a seeded 64-bit hash of the whole row falls under the
    fraction, so the choice depends neither on partitioning nor on row order.
    Charge rows are distinct, so each is chosen independently.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in charges.columns])
    u = (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))
    return charges.where(u < F.lit(fraction))


def attendance_forecast(attendance: DataFrame, train_periods, predict_periods) -> DataFrame:
    """Forecast diners per (period, day, meal) of the predicted months.

    The model is a weekday profile fitted with Spark aggregates: the median diners of
    the meal on that weekday over the training months (the median minimises the
    absolute error the forecast is judged by), falling back to the meal's median,
    then to 0.  Medians come from ``percentile_approx``, so fitting is one
    aggregation with no group gathered in one place.
    """
    date = F.make_date(F.year("period"), F.month("period"), F.col("day"))
    a = attendance.withColumn("dow", (F.dayofweek(date) - 1).cast("int"))
    train = a.where(F.col("period").isin(sorted(train_periods)))
    median = F.percentile_approx("diners", 0.5, 10000).cast("double")
    by_dow = train.groupBy("meal", "dow").agg(median.alias("dow_median"))
    by_meal = train.groupBy("meal").agg(median.alias("meal_median"))
    target = a.where(F.col("period").isin(sorted(predict_periods)))
    pred = F.coalesce(F.col("dow_median"), F.col("meal_median"), F.lit(0.0))
    return (
        target.join(by_dow, ["meal", "dow"], "left")
        .join(by_meal, "meal", "left")
        .select("period", "day", "meal", F.greatest(pred, F.lit(0.0)).cast("double").alias("predicted"))
    )
