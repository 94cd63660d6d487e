"""Keeping the lifecycle tables of the last daily runs, so that a bad run can be undone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.plans.inputs import Inputs
from lotwatch.plans.store import LifecycleStore
from lotwatch.sources.snapshots import snapshot_date_of
from lotwatch.sources.storage import new_run_folder

#: Daily runs whose lifecycle stays readable.
RUNS_KEPT = 7


def readable_versions(store: LifecycleStore) -> DataFrame:
    """One row per kept run: its snapshot's date and the listings of its lifecycle table.

    Every version is read back and counted by itself. The number of rows here is
    the number of versions kept, so they are put together on the driver.
    """
    rows = []
    current = store.table.latest_version()
    for version in store.table.committed_versions():
        newest = store.table.read_staged(version, "ledger").agg(F.max(snapshot_date_of("snapshot_name"))).first()[0]
        if newest is None:  # the state that the store was started from
            continue
        active = F.count_if(F.col("date_sold").isNull())
        total, unsold = store.table.read_staged(version, "lifecycle").agg(F.count(F.lit(1)), active).first()
        rows.append((newest, total, unsold, total - unsold, version == current))
    return store.spark.createDataFrame(rows, "snapshot_date date, listings bigint, active bigint, sold bigint, is_current boolean")


def lifecycle_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending snapshots day by day and list the versions that stay readable.

    A backlog longer than the runs kept is caught up in one go: the versions in
    between would be gone by the end.
    """
    inp = Inputs(spark, data_dir)
    store = LifecycleStore(spark, new_run_folder(spark, "lifecycle"), keep=RUNS_KEPT)
    store.seed(inp.state)
    names = [name for day, name in inp.dated_snapshots if day > inp.state_through]
    for run in (names[:-RUNS_KEPT], *([name] for name in names[-RUNS_KEPT:])):
        if run:
            store.apply_pending(inp.snapshots, inp.calendar, dt.datetime.now().replace(microsecond=0), only=run)
    return readable_versions(store)
