"""The stored lifecycle and its processing ledger, versioned together.

Each run reads the newest committed version, applies the pending snapshots
and commits a new version holding both the lifecycle and the ledger. The
commit marker is written last, so an interrupted run leaves nothing visible
and the next run applies the same snapshots again from the same state: no
snapshot is ever applied twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.operators import lifecycle as lc
from lotwatch.sources.snapshots import observations, snapshot_date_of
from lotwatch.sources.storage import VersionedTable

LEDGER_SCHEMA = (
    "snapshot_name string, processed_at timestamp_ntz, records_added bigint, "
    "records_sold bigint, records_reactivated bigint"
)


@dataclass
class MergeResult:
    lifecycle: DataFrame
    ledger: DataFrame
    applied: list[str]
    rejected: list[str]
    version: int | None


def delivered_snapshots(raw_snapshots: DataFrame) -> DataFrame:
    """Distinct dated snapshot names of the raw table, with their dates."""
    names = raw_snapshots.select("snapshot_name").distinct()
    return names.select("snapshot_name", snapshot_date_of("snapshot_name").alias("snapshot_date")).where(
        F.col("snapshot_date").isNotNull()
    )


class LifecycleStore:
    """``keep`` limits the versions that stay readable, see :class:`VersionedTable`."""

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        self.spark = spark
        self.table = VersionedTable(spark, root, keep)

    def lifecycle(self) -> DataFrame | None:
        return self.table.read("lifecycle")

    def ledger(self) -> DataFrame | None:
        return self.table.read("ledger")

    def seed(self, state: DataFrame) -> int:
        """Start the store from an existing lifecycle state with an empty ledger."""
        empty = self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.table.commit({"lifecycle": state, "ledger": empty})

    def processed_through(self) -> dt.date | None:
        """Newest applied snapshot date: from the ledger, else the state's dates."""
        ledger = self.ledger()
        if ledger is not None:
            d = ledger.agg(F.max(snapshot_date_of("snapshot_name"))).first()[0]
            if d is not None:
                return d
        state = self.lifecycle()
        if state is None:
            return None
        return state.agg(F.greatest(F.max("date_added"), F.max("date_sold"))).first()[0]

    def apply_pending(
        self,
        raw_snapshots: DataFrame,
        calendar: DataFrame,
        processed_at: dt.datetime,
        only: list[str] | None = None,
    ) -> MergeResult:
        """Apply every pending dated snapshot, oldest first, and commit.

        Pending: dated after the last applied date and not in the ledger.
        A snapshot dated on or before the last applied one is rejected as late
        (a full rebuild in date order takes it in). ``only`` limits the run to
        the given snapshot names.
        """
        state = self.lifecycle()
        ledger = self.ledger()
        through = self.processed_through()
        # Work comes from the snapshot names present in the data, so a day missing
        # from the delivery calendar is still applied. One row per day: small.
        cal_rows = delivered_snapshots(raw_snapshots).collect()
        recorded = set() if ledger is None else {r[0] for r in ledger.select("snapshot_name").collect()}
        todo = sorted(
            (r["snapshot_date"], r["snapshot_name"])
            for r in cal_rows
            if r["snapshot_name"] not in recorded and (only is None or r["snapshot_name"] in only)
        )
        applied = [n for d, n in todo if through is None or d > through]
        rejected = [n for d, n in todo if through is not None and d <= through]
        if not applied:
            current = state if state is not None else self.spark.createDataFrame([], "id bigint")
            return MergeResult(current, ledger, [], rejected, self.table.latest_version())
        obs = observations(raw_snapshots).where(F.col("snapshot_name").isin(applied))
        if state is None:
            new_state = lc.lifecycle_backfill(obs)
            events = lc.flow_events(lc.presence(obs), lc.calendar_of(obs))
        else:
            new_state, events = lc.merge_into_state(state, obs, through)
        records = lc.ledger_rows(events, processed_at)
        new_ledger = records if ledger is None else ledger.unionByName(lc.ledger_append(ledger, records))
        version = self.table.commit({"lifecycle": new_state, "ledger": new_ledger})
        return MergeResult(self.lifecycle(), self.ledger(), applied, rejected, version)
