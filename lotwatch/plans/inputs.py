"""The input tables of one data folder and the dates a daily run derives from them.

Run parameters come from the data, not the clock: the run date is the day
after the newest delivered snapshot, and the stored state is processed
through its newest date. Only tiny results (the delivery calendar, a max date)
are ever brought to the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.operators import lifecycle as lc
from lotwatch.operators import prepare as pp
from lotwatch.operators import prices as pr
from lotwatch.operators.standardize import standardize_listings
from lotwatch.settings import DEFAULT_SETTINGS, MarketSettings, as_of_date
from lotwatch.sources import tables as tb
from lotwatch.sources.snapshots import observations
from lotwatch.sources.storage import new_run_folder, work_root


@dataclass
class Inputs:
    spark: SparkSession
    data_dir: str
    settings: MarketSettings = field(default=DEFAULT_SETTINGS)

    # ---- raw tables
    @cached_property
    def snapshots(self) -> DataFrame:
        return tb.read_table(self.spark, self.data_dir, tb.SNAPSHOTS)

    @cached_property
    def calendar(self) -> DataFrame:
        return tb.read_table(self.spark, self.data_dir, tb.CALENDAR)

    @cached_property
    def state(self) -> DataFrame:
        return tb.read_table(self.spark, self.data_dir, tb.STATE)

    @cached_property
    def price_log(self) -> DataFrame:
        return tb.read_table(self.spark, self.data_dir, tb.PRICE_LOG)

    @cached_property
    def premises(self) -> DataFrame:
        return tb.read_table(self.spark, self.data_dir, tb.PREMISES)

    @cached_property
    def vins(self) -> DataFrame:
        return tb.read_table(self.spark, self.data_dir, tb.VINS)

    # ---- derived frames (lazy plans)
    @cached_property
    def obs(self) -> DataFrame:
        return observations(self.snapshots)

    @cached_property
    def lifecycle(self) -> DataFrame:
        """The backfilled lifecycle, folded once per job.

        Jobs read it in several branches with different columns, and Spark
        cannot share a scan between differently pruned branches. The fold
        ends in a checkpoint in the shared folder (see
        :func:`~lotwatch.operators.lifecycle.assign_surrogate_keys`), so every
        branch reads that copy and none rescans the snapshots.
        """
        return lc.lifecycle_backfill(self.obs)

    @cached_property
    def merged_lifecycle(self) -> DataFrame:
        """The stored state with every pending snapshot applied, read back from a fresh store."""
        from lotwatch.plans.store import LifecycleStore

        store = LifecycleStore(self.spark, new_run_folder(self.spark, "lifecycle"))
        store.seed(self.state)
        return store.apply_pending(self.snapshots, self.calendar, dt.datetime.now().replace(microsecond=0)).lifecycle

    @cached_property
    def dates(self) -> DataFrame:
        """Every day with a dated snapshot, also one whose rows all lack an id."""
        from lotwatch.plans.store import delivered_snapshots

        return delivered_snapshots(self.snapshots).select("snapshot_date").distinct()

    @cached_property
    def listings(self) -> DataFrame:
        return standardize_listings(self.lifecycle)

    @cached_property
    def events(self) -> DataFrame:
        """Price events of the whole span, materialized once like the lifecycle."""
        work_root(self.spark)
        return pr.price_history_all_pairs(self.obs, self.settings, self.dates).checkpoint()

    def prepared(self, run_date: dt.date | None = None) -> DataFrame:
        return pp.prepared_rows(self.listings, run_date or self.run_date, self.settings)

    # ---- dates
    @cached_property
    def dated_snapshots(self) -> list[tuple[dt.date, str]]:
        from lotwatch.plans.store import delivered_snapshots

        rows = delivered_snapshots(self.snapshots).select("snapshot_date", "snapshot_name").collect()
        return sorted((r[0], r[1]) for r in rows)

    @cached_property
    def newest_date(self) -> dt.date:
        return self.dated_snapshots[-1][0]

    @cached_property
    def run_date(self) -> dt.date:
        return self.newest_date + dt.timedelta(days=1)

    @property
    def as_of(self) -> dt.date:
        return as_of_date(self.run_date)

    @cached_property
    def state_through(self) -> dt.date:
        return self.state.agg(F.greatest(F.max("date_added"), F.max("date_sold"))).first()[0]

    @cached_property
    def first_pending(self) -> tuple[dt.date, str]:
        return next((d, n) for d, n in self.dated_snapshots if d > self.state_through)

    def snapshot_obs(self, name: str) -> DataFrame:
        return self.obs.where(F.col("snapshot_name") == name)
