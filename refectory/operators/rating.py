"""Rating: swipes to card holders, tariffs, exemptions and billable charges.

Resolution is a theta join on ``badge = pin OR card = card_no``.  Spark would plan
that disjunction as a nested loop, so it is rewritten as one equi-join on (key kind,
key); see ``resolve_people``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refectory.functions.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast, distinct_rows, with_ids
from refectory.functions.text import identity, is_blank_name, true_only
from refectory.operators.swipes import SWIPE_COLUMNS
from refectory.rules import DEFAULT_RULES, BillingRules

PERSON_COLUMNS = ["user_id", "first_name", "last_name", "account", "plan", "diet", "category"]
# When a person got and gave away their badge and card.
HOLDING_COLUMNS = ["badge_from", "badge_to", "card_from", "card_to"]
TARIFF_ATTRIBUTES = [
    "meal", "price", "veg_price", "special_price", "income", "repeatable", "charge_youth",
]
RATED_COLUMNS = SWIPE_COLUMNS + [
    "first_name", "last_name", "account", "plan", "diet", "category",
] + TARIFF_ATTRIBUTES
CHARGE_COLUMNS = RATED_COLUMNS + ["amount"]
# Numbers that stand for the days of diners; few enough for bitmaps of 16 MB.
DINER_DAYS = 1 << 27
EXEMPTION_RULES = [
    "youth", "special_rate", "standing_order_friday", "standing_order_saturday", "named",
]


def _keyed(df: DataFrame, first: str, second: str) -> DataFrame:
    """Each row twice: with (``_kind`` 'b', ``_key`` = ``first``) and ('c', ``second``)."""
    keys = F.array(
        F.struct(F.lit("b").alias("_kind"), F.col(first).alias("_key")),
        F.struct(F.lit("c").alias("_kind"), F.col(second).alias("_key")),
    )
    return df.select("*", F.explode(keys).alias("_k")).select("*", "_k._kind", "_k._key").drop("_k")


def _held(key: str) -> Column:
    """Whether the person held their ``key`` (badge or card) at the minute of the swipe."""
    day = F.make_timestamp_ntz(F.year("period"), F.month("period"), F.col("day"), F.lit(0), F.lit(0), F.lit(0))
    at = day + F.make_dt_interval(mins=F.col("minute"))
    start, end = F.col(f"{key}_from"), F.col(f"{key}_to")
    return F.coalesce(at >= start, F.lit(True)) & F.coalesce(at < end, F.lit(True))


def resolve_people(swipes: DataFrame, people: DataFrame, how: str = "left",
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Pair each swipe with every card holder whose badge or card it shows.

    Exact text; NULL never matches and '' matches ''.  A person matching on both keys
    gives one row; a swipe whose badge and card name two people gives two.  With
    ``how='left'`` a swipe matching nobody gives one row with NULL person columns.
    Output: the swipe's columns, then ``badge, card`` and ``PERSON_COLUMNS``.

    The disjunction is one equi-join on (key kind, key): each swipe is looked up by
    its pin among badges and by its card number among cards.  A card match whose
    badge also matches the pin is the same person found twice and is dropped.  An
    unmatched swipe keeps the empty row of its badge lookup when its card is unknown
    too.  The swipes are read once; the card holders are broadcast when a count
    proves them small, and otherwise both sides shuffle on the key, where adaptive
    execution splits a hot key such as a shared guest pass.

    ``people`` can say when each person held their badge and card, in ``HOLDING_COLUMNS``
    (NULL: no limit).  With ``how='inner'`` a swipe then finds only those who held its badge
    or card at that minute.
    """
    dated = set(HOLDING_COLUMNS) <= set(people.columns)
    if dated and how != "inner":
        raise ValueError("holding times need how='inner'")
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    ppl = people.select("badge", "card", *PERSON_COLUMNS)
    held = people.select(*ppl.columns, *HOLDING_COLUMNS) if dated else ppl
    holders = bounded_broadcast(_keyed(held, "badge", "card").where(F.col("_key").isNotNull()), 2 * max_broadcast_rows)
    s = swipes
    if how == "left":
        cards = bounded_broadcast(
            ppl.where(F.col("card").isNotNull()).select(F.col("card").alias("card_no")).distinct()
            .withColumn("_card_known", F.lit(True)),
            max_broadcast_rows,
        )
        s = s.join(cards, "card_no", "left").select(*swipes.columns, "_card_known")
    joined = _keyed(s, "pin", "card_no").join(holders, ["_kind", "_key"], "left")
    matched = F.col("user_id").isNotNull()
    by_badge = F.col("pin") == F.col("badge")
    if dated:
        by_badge = by_badge & _held("badge")
        matched = matched & ((F.col("_kind") == "b") & _held("badge") | (F.col("_kind") == "c") & _held("card"))
    first_find = (F.col("_kind") == "b") | ~true_only(by_badge)
    keep = matched & first_find
    if how == "left":
        keep = keep | (~matched & (F.col("_kind") == "b") & F.col("_card_known").isNull())
    return joined.where(keep).select(*swipes.columns, *ppl.columns)


def match_tariffs(df: DataFrame, tariffs: DataFrame, how: str = "left",
                  columns=None, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Attach every tariff of equal period, weekday, day and reader whose inclusive
    minute window holds the swipe's minute.  With ``how='left'`` a swipe with no
    tariff keeps one row with NULL tariff columns.  Overlapping windows each match.
    """
    cols = list(columns or ["line_no", "start_min", "finish_min"] + TARIFF_ATTRIBUTES)
    keys = ["period", "dow", "day", "device_name", "event_point_name"]
    t = bounded_broadcast(tariffs.select(*keys, *cols), max_broadcast_rows).alias("t")
    d = df.alias("d")
    cond = [F.col(f"d.{k}") == F.col(f"t.{k}") for k in keys]
    cond.append(F.col("d.minute").between(F.col("t.start_min"), F.col("t.finish_min")))
    return d.join(t, cond, how).select("d.*", *[F.col(f"t.{c}") for c in cols])


def rated_rows(swipes: DataFrame, people: DataFrame, tariffs: DataFrame,
               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, by_holder: bool = False,
               copies: bool = False) -> DataFrame:
    """Swipes of named card holders with their tariffs, before exemptions.

    Rows equal in all rated columns collapse to one (a mirrored reader listed twice,
    or namesakes with equal attributes), or stay with ``copies``.  With ``by_holder`` the
    rows also carry ``user_id``, so those of different card holders stay apart.
    """
    columns = RATED_COLUMNS + ["user_id"] * by_holder
    named = resolve_people(swipes, people, "inner", max_broadcast_rows).where(
        ~is_blank_name(F.col("first_name"), F.col("last_name"))
    )
    rated = match_tariffs(named, tariffs, max_broadcast_rows=max_broadcast_rows).select(*columns)
    return rated if copies else distinct_rows(rated, ["period", "id"])


def exemption_conditions(rules: BillingRules = DEFAULT_RULES) -> dict[str, Column]:
    """The column-only exemption rules; the named rule is a join (``exempt_named``)."""
    c = F.col
    return {
        "youth": (c("category") == rules.youth_code) & ~c("charge_youth"),
        "special_rate": (c("category") == rules.special_code)
        & (c("special_price").isNull() | (c("special_price") == 0)),
        "standing_order_friday": (c("plan") == rules.standing_order_code)
        & (c("dow") == rules.friday)
        & (c("minute") > rules.standing_order_cutoff_min),
        "standing_order_saturday": (c("plan") == rules.standing_order_code) & (c("dow") == rules.saturday),
    }


def exempt_named(rated: DataFrame, exempt_people: DataFrame, keep: bool = True) -> DataFrame:
    """Drop (or, with ``keep=False``, keep only) rows of listed people, exact names."""
    names = bounded_broadcast(exempt_people.select("first_name", "last_name").distinct())
    out = rated.join(names, ["first_name", "last_name"], "left_anti" if keep else "left_semi")
    return out.select(*rated.columns)


def apply_exemptions(rated: DataFrame, exempt_people: DataFrame, rules: BillingRules = DEFAULT_RULES) -> DataFrame:
    """Remove exempt rows; a rule whose condition is NULL removes nothing."""
    keep = F.lit(True)
    for cond in exemption_conditions(rules).values():
        keep = keep & ~true_only(cond)
    return exempt_named(rated.where(keep), exempt_people)


def rate_swipes(swipes: DataFrame, people: DataFrame, tariffs: DataFrame, exempt_people: DataFrame,
                rules: BillingRules = DEFAULT_RULES,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, by_holder: bool = False,
                copies: bool = False) -> DataFrame:
    """Rated, non-exempt rows: swipe, person and tariff attributes (see ``rated_rows``)."""
    rated = rated_rows(swipes, people, tariffs, max_broadcast_rows, by_holder, copies)
    return apply_exemptions(rated, exempt_people, rules)


def amount_due(rules: BillingRules = DEFAULT_RULES, special: bool = True) -> Column:
    """Price tier: vegetarian, then (optionally) special rate, then standard."""
    c = F.col
    out = F.when(c("diet") == rules.vegetarian_code, c("veg_price"))
    if special:
        out = out.when(c("category") == rules.special_code, c("special_price"))
    return out.otherwise(c("price"))


def _meal_order():
    rest = [c for c in RATED_COLUMNS if c not in ("minute", "id")]
    return [F.col(c).asc_nulls_last() for c in ["minute", "id"] + rest]


def repeated_at_meal(rated: DataFrame) -> DataFrame:
    """Priced rows of once-only meals that the repeat rule leaves uncharged.

    One row per (period, day, meal, identity) is charged, readers ignored; all NULL
    identities form one group.  It has the smallest minute, then id, then the remaining
    columns in order, NULLs last.  An aggregate finds these rows, combined before the
    shuffle, and an anti join removes them, so no task holds all swipes of one identity.
    """
    once = rated.where(F.col("meal").isNotNull() & ~F.col("repeatable"))
    rest = [c for c in RATED_COLUMNS if c not in ("minute", "id")]
    # NULLs are the smallest values of a struct, so a flag before each column puts them last.
    place = F.struct(*(x for c in ["minute", "id", *rest] for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))
    once = once.select("*", place.alias("_place"))
    charged = once.groupBy("period", "day", "meal", identity(F.col("first_name"), F.col("last_name"))).agg(F.min("_place").alias("_place"))
    return once.join(charged.select("_place"), "_place", "left_anti").select(*rated.columns)


def _diner(by_holder: bool) -> Column:
    return F.col("user_id") if by_holder else identity(F.col("first_name"), F.col("last_name"))


def diner_day(by_holder: bool = False) -> Column:
    """A number for the diner and day of a rated row.  Different ones can share a number."""
    return F.pmod(F.xxhash64("period", "day", _diner(by_holder)), F.lit(DINER_DAYS)).alias("diner_day")


def on_diner_days(rated: DataFrame, days: DataFrame) -> DataFrame:
    """The ``rated`` rows or charges whose ``diner_day`` is in ``days``.  The repeat rule looks at
    one diner and day at a time, so it charges these rows as it would among all others."""
    return with_ids(rated.withColumn("diner_day", diner_day()), days, name="diner_day").select(*rated.columns)


def by_diner(rated: DataFrame, by_holder: bool = False, tasks: int | None = None) -> DataFrame:
    """The priced rows of ``rated``, shuffled so that one task has all of a diner's day; with
    ``tasks`` over so many tasks."""
    keys = ["period", "day", _diner(by_holder)]
    return rated.where(F.col("meal").isNotNull()).repartition(*([tasks] if tasks else []), *keys)


def charged_rows(rated: DataFrame, by_holder: bool = False) -> DataFrame:
    """Every repeatable priced row, plus the kept row of each once-per-meal group.

    Both branches come from one window, so the rated rows are read once: a
    repeatable row is its own group (its whole row is part of the group key, so one of
    equal rows is kept), a non-repeatable row shares the group of its period,
    day, meal and identity.  Keeping ``row_number() == 1`` is a top-1 per group,
    which Spark cuts per partition before the shuffle, so a hot identity (a shared
    guest pass) never piles up in one task.
    """
    priced = rated.where(F.col("meal").isNotNull())
    own_group = F.when(F.col("repeatable"), F.struct(*[F.col(c) for c in RATED_COLUMNS]))
    w = Window.partitionBy("period", "day", "meal", _diner(by_holder), own_group).orderBy(*_meal_order())
    return priced.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def billable_charges(rated: DataFrame, rules: BillingRules = DEFAULT_RULES, by_holder: bool = False) -> DataFrame:
    """The rated rows that are charged (see ``charged_rows``), with the amount due.

    A meal is charged once per full name, or with ``by_holder`` once per card holder; the
    rated rows must then carry ``user_id``.
    """
    return charged_rows(rated, by_holder).withColumn("amount", amount_due(rules).cast("int")).select(*CHARGE_COLUMNS)


def charge_swipes(swipes: DataFrame, people: DataFrame, tariffs: DataFrame, exempt_people: DataFrame,
                  rules: BillingRules = DEFAULT_RULES, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                  by_holder: bool = False, diner_days: DataFrame | None = None,
                  tasks: int | None = None) -> DataFrame:
    """Billable charges of ``swipes``, which can hold copies; with ``diner_days`` only those of
    these diners and days (see ``on_diner_days``).

    The repeat rule keeps one of equal rows, so nothing is de-duplicated before it.  The
    priced rows are shuffled once, by diner and day; a task then sorts its share of them and
    holds no table of rows.  ``tasks`` keeps these shares small for a long log (see
    ``joins.tasks_for``).
    """
    rated = rate_swipes(swipes, people, tariffs, exempt_people, rules, max_broadcast_rows, by_holder, copies=True)
    if diner_days is not None:
        rated = on_diner_days(rated.where(F.col("meal").isNotNull()), diner_days)
    return billable_charges(by_diner(rated, by_holder, tasks), rules, by_holder)
