"""Card-holder checks: record quality, shared identities and shared credentials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refectory.functions.components import connected_components
from refectory.functions.text import WHITE_SPACE_CLASS, identity, is_blank_name
from refectory.rules import DEFAULT_RULES, BillingRules


def _filled(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def _shared(people: DataFrame, col: str) -> DataFrame:
    """user_ids whose non-empty ``col`` value is held by another row too."""
    counts = people.where(_filled(col)).groupBy(col).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return people.join(counts, col, "left_semi").select("user_id")


def people_quality(people: DataFrame, rules: BillingRules = DEFAULT_RULES) -> DataFrame:
    """One row per (card holder, problem) that applies."""
    c = F.col

    def blank(x: str) -> F.Column:
        return c(x).isNull() | (c(x) == "")

    padded_re = rf"\A{WHITE_SPACE_CLASS}|{WHITE_SPACE_CLASS}\z"
    only_space = rf"\A{WHITE_SPACE_CLASS}*\z"
    codes_ok = (
        (c("diet").isNull() | c("diet").isin("0", rules.vegetarian_code))
        & (c("category").isNull() | c("category").isin("0", rules.youth_code, rules.special_code))
        & (c("plan").isNull() | c("plan").isin("1", rules.standing_order_code))
    )
    checks = {
        "blank_name": is_blank_name(c("first_name"), c("last_name")),
        "half_name": c("first_name").isNull() != c("last_name").isNull(),
        "no_credential": blank("badge") & blank("card"),
        "no_account": c("account").isNull() | c("account").rlike(only_space),
        "bad_code": ~codes_ok,
        "padded": F.coalesce(c("first_name").rlike(padded_re), F.lit(False))
        | F.coalesce(c("last_name").rlike(padded_re), F.lit(False))
        | F.coalesce(c("account").rlike(padded_re), F.lit(False)),
    }
    found = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]))
    flags = people.select("user_id", F.explode(found).alias("problem"))
    shared = _shared(people, "badge").withColumn("problem", F.lit("shared_badge")).unionByName(
        _shared(people, "card").withColumn("problem", F.lit("shared_card"))
    )
    return flags.unionByName(shared)


def namesake_groups(people: DataFrame) -> DataFrame:
    """Billing identities held by two or more card holders, with their user_ids.

    All holders with a NULL name part share the NULL identity.
    """
    return (
        people.groupBy(identity(F.col("first_name"), F.col("last_name")).alias("identity"))
        .agg(F.count(F.lit(1)).alias("people"), F.array_sort(F.collect_list("user_id")).alias("user_ids"))
        .where(F.col("people") >= 2)
    )


def credential_conflicts(swipes: DataFrame, people: DataFrame) -> DataFrame:
    """Swipes whose badge names one card holder and whose card names another."""
    a = people.select(F.col("badge"), F.col("user_id").alias("badge_user_id")).where(F.col("badge").isNotNull())
    b = people.select(F.col("card"), F.col("user_id").alias("card_user_id")).where(F.col("card").isNotNull())
    s = swipes.select("period", "id", "pin", "card_no")
    return (
        s.join(a, s["pin"] == a["badge"])
        .join(b, s["card_no"] == b["card"])
        .where(F.col("badge_user_id") != F.col("card_user_id"))
        .select("period", "id", "pin", "card_no", "badge_user_id", "card_user_id")
    )


def unknown_card_owner_guess(log: DataFrame, people: DataFrame) -> DataFrame:
    """Most likely holder of each unknown card: the holder of the badge shown most
    often together with it (distinct events), the smallest user_id on ties.

    Only badges held by exactly one card holder count.
    """
    cards = people.where(F.col("card").isNotNull()).select(F.col("card").alias("card_no"))
    single = (
        people.where(F.col("badge").isNotNull())
        .groupBy("badge")
        .agg(F.count(F.lit(1)).alias("n"), F.min("user_id").alias("user_id"))
        .where(F.col("n") == 1)
        .select(F.col("badge").alias("pin"), "user_id")
    )
    rows = (
        log.select("id", "pin", "card_no")
        .where(F.col("card_no").isNotNull() & (F.col("card_no") != "") & F.col("pin").isNotNull() & (F.col("pin") != ""))
        .join(cards, "card_no", "left_anti")
        .join(single, "pin")
    )
    together = rows.groupBy("card_no", "user_id").agg(F.count_distinct("id").alias("together"))
    best = together.groupBy("card_no").agg(F.min(F.struct((-F.col("together")).alias("k"), "user_id")).alias("b"))
    return best.select("card_no", F.col("b.user_id").alias("user_id"), (-F.col("b.k")).cast("long").alias("together"))


def credential_edges(people: DataFrame, log: DataFrame) -> DataFrame:
    """Edges (src, dst) between card holders linked by a shared badge, a shared card,
    or a log row showing one's badge with the other's card.

    Holders sharing a value are linked as a star to the group's smallest user_id, so
    a value held by many people adds one edge per holder, not one per pair.
    """
    def star(col: str) -> DataFrame:
        held = people.where(_filled(col)).select(col, "user_id")
        root = held.groupBy(col).agg(F.min("user_id").alias("root"))
        return held.join(root, col).where(F.col("user_id") != F.col("root")).select(
            F.col("user_id").alias("src"), F.col("root").alias("dst")
        )

    pairs = (
        log.select("pin", "card_no")
        .where(F.col("pin").isNotNull() & (F.col("pin") != "") & F.col("card_no").isNotNull() & (F.col("card_no") != ""))
        .distinct()
    )
    by_badge = people.where(_filled("badge")).select(F.col("badge").alias("pin"), F.col("user_id").alias("src"))
    by_card = people.where(_filled("card")).select(F.col("card").alias("card_no"), F.col("user_id").alias("dst"))
    shown = pairs.join(by_badge, "pin").join(by_card, "card_no").where(F.col("src") != F.col("dst")).select("src", "dst")
    return star("badge").unionByName(star("card")).unionByName(shown).distinct()


def credential_clusters(spark: SparkSession, people: DataFrame, log: DataFrame) -> DataFrame:
    """Clusters of two or more card holders linked by shared credentials."""
    comp = connected_components(spark, credential_edges(people, log))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").where(F.col("size") >= 2).select(
        F.col("node").alias("user_id"), F.col("component").alias("cluster_id"), "size"
    )
