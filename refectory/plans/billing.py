"""One billing run: the stages of the chain, each computed once.

``BillingRun`` computes the chain lazily.  Stages named in ``store`` are written to
its run folder, partitioned by period, and read back:

    rejects  - invalid price-sheet cells (any reject keeps its month out of billing)
    tariffs  - normalised tariffs of the valid months
    swipes   - de-duplicated dining swipes
    rated    - rated, non-exempt rows
    charges  - billable charges with the amount due

Later stages read the stored earlier ones, which cuts the lineage: a lost executor
recomputes from the last stored stage, not from the raw log.  Stages not stored stay
part of the lazy plan of the stage that uses them.  A run in the folder of a stopped one
takes the stages that are complete there.

With ``diner_days`` a run charges only these diners and days (see ``rating.on_diner_days``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refectory.functions.joins import DEFAULT_BROADCAST_ROWS, tasks_for
from refectory.functions.periods import normalize_periods
from refectory.operators import rating, swipes, tariffs
from refectory.rules import DEFAULT_RULES, BillingRules
from refectory.sources.stages import load_stage, save_stage, stored_periods
from refectory.sources.tables import Inputs


STAGES = ("rejects", "tariffs", "swipes", "rated", "charges")


class BillingRun:
    def __init__(self, spark: SparkSession, inputs: Inputs, periods, work_dir: str,
                 rules: BillingRules = DEFAULT_RULES, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 store=STAGES, diner_days: DataFrame | None = None):
        self.spark = spark
        self.store = set(store)
        self.inputs = inputs
        self.periods = normalize_periods(periods)
        self.work_dir = work_dir
        self.rules = rules
        self.max_broadcast_rows = max_broadcast_rows
        self.diner_days = diner_days
        self._stored: dict[str, DataFrame] = {}

    def path(self, stage: str) -> str:
        return os.path.join(self.work_dir, stage)

    def _stage(self, name: str, build, partitioned: bool = True) -> DataFrame:
        if name not in self._stored:
            if name not in self.store:
                self._stored[name] = build()
            elif partitioned:
                if not set(self.periods) <= stored_periods(self.spark, self.path(name)):
                    save_stage(build(), self.path(name), self.periods)
                self._stored[name] = load_stage(self.spark, self.path(name), self.periods)
            else:
                df = build()
                df.write.mode("overwrite").parquet(self.path(name))
                self._stored[name] = self.spark.read.schema(df.schema).parquet(self.path(name))
        return self._stored[name]

    def sheet(self) -> DataFrame:
        return self.inputs.tariff_sheet.where(F.col("period").isin(self.periods))

    def rejects(self) -> DataFrame:
        return self._stage(
            "rejects", lambda: tariffs.tariff_rejects(self.sheet(), self.inputs.readers, self.rules), partitioned=False
        )

    def tariffs(self) -> DataFrame:
        return self._stage(
            "tariffs",
            lambda: tariffs.load_tariffs(self.sheet(), self.inputs.readers, self.rules, rejects=self.rejects()),
        )

    def swipes(self) -> DataFrame:
        return self._stage(
            "swipes", lambda: swipes.extract_swipes(self.inputs.access_log, self.inputs.readers, self.periods)
        )

    def swipes_with_copies(self, spread: bool = False) -> DataFrame:
        """The stored swipes; a run that doesn't store them takes all from the log, copies too."""
        if "swipes" in self.store:
            return self.swipes().repartition("period", "id") if spread else self.swipes()
        return swipes.swipe_events(self.inputs.access_log, self.inputs.readers, self.periods, spread)

    def rated(self) -> DataFrame:
        """Rated, non-exempt rows (lazy; stored with ``store_rated``)."""
        # Copies of a swipe give equal rated rows, which collapse there.
        return rating.rate_swipes(
            self.swipes_with_copies(spread=True), self.inputs.people, self.tariffs(), self.inputs.exempt_people,
            self.rules, self.max_broadcast_rows,
        )

    def store_rated(self) -> DataFrame:
        return self._stage("rated", self.rated)

    def charges(self) -> DataFrame:
        """Billable charges: from the rated rows or swipes that the run stores, else from the log."""
        return self._stage("charges", self._charges)

    def _charges(self) -> DataFrame:
        if "rated" in self.store:
            return rating.billable_charges(self.store_rated(), self.rules)
        tasks = None
        if self.diner_days is None:
            tasks = tasks_for(self.swipes() if "swipes" in self.store else self.inputs.access_log)
        return rating.charge_swipes(
            self.swipes_with_copies(), self.inputs.people, self.tariffs(), self.inputs.exempt_people, self.rules,
            self.max_broadcast_rows, diner_days=self.diner_days, tasks=tasks,
        )

    def billed_periods(self) -> list:
        """Requested periods whose sheet has no reject (a small listing of months)."""
        rejected = {r[0] for r in self.rejects().select("period").distinct().collect()}
        return [p for p in self.periods if p not in rejected]
