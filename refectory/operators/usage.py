"""Reader traffic and diner movement from the dining swipes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refectory.functions.joins import bounded_broadcast
from refectory.functions.text import clock_text
from refectory.operators.rating import exemption_conditions, rated_rows
from refectory.operators.swipes import PAIR
from refectory.rules import DEFAULT_RULES, BillingRules


def first_last_swipe(resolved: DataFrame) -> DataFrame:
    """Each card holder's first and last dining swipe, swipes and readers per day."""
    return (
        resolved.where(F.col("user_id").isNotNull() & F.col("hm").isNotNull())
        .groupBy("period", "day", "user_id")
        .agg(
            F.min("hm").alias("first_hm"),
            F.max("hm").alias("last_hm"),
            F.count(F.lit(1)).alias("swipes"),
            F.count_distinct(F.struct(*PAIR)).alias("readers"),
        )
    )


def group_dining(resolved: DataFrame, members: DataFrame) -> DataFrame:
    """Members of each access group who swiped at dining readers, per period.

    A swipe counts once for every group it reaches.  Swipes are counted for each user
    first, so the join multiplies one row per user and month, not every swipe.
    """
    membership = members.where(F.col("user_id").isNotNull()).select("group_id", "user_id").distinct()
    by_user = resolved.where(F.col("user_id").isNotNull()).groupBy("period", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return by_user.join(membership, "user_id").groupBy("group_id", "period").agg(
        F.count(F.lit(1)).alias("diners"), F.sum("n").alias("swipes")
    )


def reader_hourly_load(swipes: DataFrame) -> DataFrame:
    """Swipes per dining reader and hour of day, per period."""
    return (
        swipes.where(F.col("minute").isNotNull())
        .groupBy("period", *PAIR, F.floor(F.col("minute") / 60).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("swipes"))
    )


def peak_quarter_hour(swipes: DataFrame) -> DataFrame:
    """The busiest quarter hour of each reader on each day (earliest on ties)."""
    quarters = (
        swipes.where(F.col("minute").isNotNull())
        .groupBy("period", "day", *PAIR, F.floor(F.col("minute") / 15).cast("int").alias("quarter"))
        .agg(F.count(F.lit(1)).alias("swipes"))
    )
    best = quarters.groupBy("period", "day", *PAIR).agg(
        F.min(F.struct((-F.col("swipes")).alias("k"), "quarter")).alias("b")
    )
    return best.select(
        "period", "day", *PAIR,
        clock_text(F.col("b.quarter") * 15).alias("window_start"),
        (-F.col("b.k")).cast("long").alias("swipes"),
    )


def exemption_audit(swipes: DataFrame, people: DataFrame, tariffs: DataFrame, exempt_people: DataFrame,
                    periods, rules: BillingRules = DEFAULT_RULES) -> DataFrame:
    """Rated rows each exemption rule would remove, per period and rule (zeros kept)."""
    base = rated_rows(swipes, people, tariffs)
    names = exempt_people.select("first_name", "last_name").distinct().withColumn("_named", F.lit(True))
    x = base.join(bounded_broadcast(names), ["first_name", "last_name"], "left")
    conds = dict(exemption_conditions(rules))
    conds["named"] = F.coalesce(F.col("_named"), F.lit(False))
    counts = x.groupBy("period").agg(
        *[F.count(F.when(F.coalesce(cond, F.lit(False)), 1)).alias(rule) for rule, cond in conds.items()]
    )
    rules_order = list(conds)
    grid = F.array(*[F.struct(F.lit(p).alias("period"), F.lit(r).alias("rule")) for p in periods for r in rules_order])
    spark = swipes.sparkSession
    cells = spark.range(1).select(F.explode(grid).alias("g")).select("g.period", "g.rule")
    long = counts.select(
        "period",
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("dropped")) for r in rules_order])).alias(
            "x"
        ),
    ).select("period", "x.rule", "x.dropped")
    return cells.join(long, ["period", "rule"], "left").select(
        "period", "rule", F.coalesce(F.col("dropped"), F.lit(0)).cast("long").alias("dropped")
    )


def anomaly_features(resolved: DataFrame, odd_before_min: int = 6 * 60, odd_after_min: int = 22 * 60) -> DataFrame:
    """Monthly dining behaviour of each card holder: swipes, dining days, readers used,
    swipes at odd hours and swipes per dining day."""
    x = resolved.where(F.col("user_id").isNotNull() & F.col("minute").isNotNull())
    odd = (F.col("minute") < odd_before_min) | (F.col("minute") >= odd_after_min)
    f = x.groupBy("period", "user_id").agg(
        F.count(F.lit(1)).alias("swipes"),
        F.count_distinct("day").alias("days"),
        F.count_distinct(F.struct(*PAIR)).alias("readers"),
        F.count(F.when(odd, 1)).alias("odd_hour_swipes"),
    )
    return f.withColumn("swipes_per_day", (F.col("swipes") / F.col("days")).cast("double"))


def swipe_anomaly_scores(resolved: DataFrame) -> DataFrame:
    """Score each card holder's month for manual review.

    Each feature is standardised against all holders of that month (z-score); the
    score sums the positive z-scores of swipes per day, readers used and the share of
    odd-hour swipes, so only unusually high behaviour raises it.
    """
    f = anomaly_features(resolved).withColumn("odd_share", (F.col("odd_hour_swipes") / F.col("swipes")).cast("double"))
    feats = ["swipes_per_day", "readers", "odd_share"]
    stats = f.groupBy("period").agg(
        *[F.avg(c).alias(f"{c}_mu") for c in feats], *[F.stddev_pop(c).alias(f"{c}_sd") for c in feats]
    )
    x = f.join(stats, "period")
    z = {c: F.when(F.col(f"{c}_sd") > 0, (F.col(c) - F.col(f"{c}_mu")) / F.col(f"{c}_sd")).otherwise(F.lit(0.0))
         for c in feats}
    score = sum((F.greatest(zc, F.lit(0.0)) for zc in z.values()), F.lit(0.0))
    return x.select(
        "period", "user_id", "swipes", "days", "readers", "odd_hour_swipes",
        score.cast("double").alias("score"),
    )


def heavy_credentials(swipes: DataFrame, min_share: float = 0.0095) -> DataFrame:
    """Badges holding at least ``min_share`` of a period's dining swipes, with their
    swipe counts.

    Counts are exact: a (period, pin) aggregation with map-side partial counts,
    joined to one total per period, so a hot guest pass costs no more than any badge.
    """
    s = swipes.where(F.col("pin").isNotNull())
    per = s.groupBy("period", "pin").agg(F.count(F.lit(1)).alias("swipes_est"))
    totals = s.groupBy("period").agg(F.count(F.lit(1)).alias("_total"))
    return (
        per.join(F.broadcast(totals), "period")
        .where(F.col("swipes_est") >= F.col("_total") * min_share)
        .select("period", "pin", "swipes_est")
    )
