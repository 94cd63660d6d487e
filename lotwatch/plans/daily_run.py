"""The daily run: merge, standardize, track prices, report, publish, record.

Each step reads the tables the previous step left and writes its own; a
failed step is recorded and later steps still run. A statistics row is
appended for every run, also when a step fails. Tables live under one
warehouse folder:

* ``lifecycle/``      versioned lifecycle state and ledger
* ``listings/``       versioned standardized listings
* ``price_history/``  append-only price events, partitioned by change date
* ``segment_report/`` versioned published report
* ``run_stats/``      append-only run statistics
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwatch.operators import prepare as pp
from lotwatch.operators import prices as pr
from lotwatch.operators import quality as qc
from lotwatch.operators import segments as sg
from lotwatch.operators.lifecycle import changed_keys
from lotwatch.operators.standardize import standardize_listings
from lotwatch.plans.store import LifecycleStore, delivered_snapshots
from lotwatch.settings import DEFAULT_SETTINGS, MarketSettings, as_of_date
from lotwatch.sources.snapshots import observations
from lotwatch.sources.storage import VersionedTable, append_rows, path_exists, work_root

log = logging.getLogger("lotwatch")

RUN_STATS_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("merged_total", T.LongType()),
        T.StructField("merged_active", T.LongType()),
        T.StructField("merged_sold", T.LongType()),
        T.StructField("standart_total", T.LongType()),
        T.StructField("standart_active", T.LongType()),
        T.StructField("standart_sold", T.LongType()),
        T.StructField("snapshots_processed", T.LongType()),
        T.StructField("price_changes_today", T.LongType()),
        T.StructField("analytics_groups", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("steps_run", T.StringType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("errors", T.StringType()),
    ]
)


def publish_report(table: VersionedTable, candidate: DataFrame) -> tuple[bool, DataFrame | None]:
    """Stage the candidate, validate the staged copy, promote it only if valid.

    Returns whether it was published and the report readers now see (the
    previous one when validation fails, None if there never was one).
    """
    version = table.stage({"data": candidate})
    staged = table.read_staged(version)
    checks = qc.validate_report(staged).collect()
    passed = all(r["passed"] for r in checks)
    if passed:
        table.promote(version)
    else:
        for r in checks:
            if r["violations"]:
                log.error("report check %s failed on %d rows; keeping the old report", r["check"], r["violations"])
    return passed, table.read()


def replace_listings(table: VersionedTable, fresh: DataFrame, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Replace the listings table in full and return it; report its changed keys and failed checks.

    The keys added and removed are stored with the new version, as its part ``changes``.
    """
    table.commit({"data": fresh, "changes": changed_keys(table.read(), fresh)})
    current = table.read()
    changes = dict(table.read("changes").groupBy("change").count().collect())
    log.warning("listings refresh: %d keys added, %d removed", changes.get("added", 0), changes.get("removed", 0))
    for r in qc.listings_quality_checks(current, settings).where("violations > 0").collect():
        log.warning("listings check %s (%s): %d", r["check"], r["severity"], r["violations"])
    return current


def attempt(read: Callable[[], Any], otherwise: Any = None) -> Any:
    """What ``read`` gives, or ``otherwise`` when a table that it needs cannot be read."""
    try:
        return read()
    except Exception as failure:  # whatever is wrong with a table, the run is still recorded
        log.error("left out of the run statistics: %s", failure)
        return otherwise


def status_row(df: DataFrame | None) -> tuple[int | None, int | None, int | None]:
    if df is None:
        return None, None, None
    r = attempt(lambda: qc.status_counts(df).first())
    return (None, None, None) if r is None else (r["total"], r["active"], r["sold"])


def run_statistics_row(
    spark: SparkSession,
    run_date: dt.date,
    lifecycle: DataFrame | None,
    listings: DataFrame | None,
    snapshots_processed: int | None,
    history: DataFrame | None,
    newest_date: dt.date | None,
    report: DataFrame | None,
    status: str,
    steps_run: str,
    duration_seconds: float,
    errors: str | None,
) -> DataFrame:
    """One statistics row; a table that cannot be read gives NULL (0 for price changes)."""
    mt, ma, ms = status_row(lifecycle)
    st, sa, ss = status_row(listings)
    changes = 0
    if history is not None and newest_date is not None:
        changes = attempt(lambda: history.where(F.col("change_date") == F.lit(newest_date)).count(), 0)
    groups = attempt(report.count) if report is not None else None
    row = (run_date, mt, ma, ms, st, sa, ss, snapshots_processed, changes, groups, status, steps_run,
           float(duration_seconds), errors)
    return spark.createDataFrame([row], RUN_STATS_SCHEMA)


@dataclass
class StepResult:
    step: str
    status: str
    output_rows: int | None
    error: str | None = None


@dataclass
class DailyRun:
    """One day's run against a warehouse folder."""

    spark: SparkSession
    warehouse: str
    settings: MarketSettings = field(default=DEFAULT_SETTINGS)

    def __post_init__(self):
        root = self.warehouse.rstrip("/")
        self.store = LifecycleStore(self.spark, f"{root}/lifecycle")
        self.listings_table = VersionedTable(self.spark, f"{root}/listings")
        self.report_table = VersionedTable(self.spark, f"{root}/segment_report")
        self.history_path = f"{root}/price_history"
        self.stats_path = f"{root}/run_stats"
        #: Step, errors, warnings and verdict of the last run's checks.
        self.checks: list[tuple[str, int, int, str]] = []

    def seed(self, state: DataFrame | None, price_log: DataFrame | None) -> None:
        """Start an empty warehouse from a stored lifecycle and price log."""
        if state is not None and self.store.lifecycle() is None:
            self.store.seed(state)
        if price_log is not None and not path_exists(self.spark, self.history_path):
            append_rows(pr._as_event(price_log), self.history_path, ["change_date"])

    def history(self) -> DataFrame | None:
        if not path_exists(self.spark, self.history_path):
            return None
        return self.spark.read.parquet(self.history_path)

    def _check_rows(self, step: str, run_date: dt.date, calendar: DataFrame) -> DataFrame:
        columns = ["check", "severity", "violations"]
        if step == "merge":
            state = self.store.lifecycle()
            counts = qc.check_row_counts(self.spark, {"lifecycle": state}, ("lifecycle",)).select(F.lit("row_count").alias("check"), "severity")
            ledger = qc.check_ledger_coverage(self.store.ledger(), calendar).select(F.lit("ledger_coverage").alias("check"), "severity")
            both = counts.unionByName(ledger).withColumn("violations", F.lit(None).cast("long"))
            return qc.state_checks(state, run_date, self.settings).select(*columns).unionByName(both)
        if step == "transform":
            return qc.listings_quality_checks(self.listings_table.read(), self.settings).select(*columns)
        if step == "price_tracking":
            history = self.history()
            if history is None:
                return self.spark.createDataFrame([("row_count", "ok", 0)], "check string, severity string, violations bigint")
            return qc.run_checks(history, qc.price_event_checks(self.settings), "price_history").select(*columns)
        return qc.validate_report(self.report_table.last_staged()).select(*columns)

    def _check(self, step: str, run_date: dt.date, calendar: DataFrame) -> None:
        """Check the table that a step left; one that cannot be read is one error."""
        try:
            found = qc.quality_verdict(self._check_rows(step, run_date, calendar).withColumn("table_name", F.lit(step))).first()
            self.checks.append(tuple(found))
        except Exception:  # later steps still run
            log.exception("the table of step %s cannot be checked", step)
            self.checks.append((step, 1, 0, "failed"))
        if self.checks[-1][3] == "failed":
            log.error("checks after step %s failed: %d errors", step, self.checks[-1][1])

    def run(self, snapshots: DataFrame, calendar: DataFrame, run_date: dt.date) -> list[StepResult]:
        started = time.monotonic()
        results: list[StepResult] = []
        processed = 0
        appended: DataFrame | None = None
        self.checks = []

        def step(name, fn):
            try:
                rows = fn()
                results.append(StepResult(name, "ok", rows))
            except Exception as exc:  # a failed step is recorded; later steps still run
                log.exception("step %s failed", name)
                results.append(StepResult(name, "failed", None, f"{type(exc).__name__}: {exc}"))
            self._check(name, run_date, calendar)

        def merge():
            nonlocal processed
            result = self.store.apply_pending(snapshots, calendar, dt.datetime.combine(run_date, dt.time()))
            processed = len(result.applied)
            return self.store.lifecycle().count()

        def transform():
            lifecycle = self.store.lifecycle()
            fresh = standardize_listings(lifecycle)
            previous = self.listings_table.read()
            if previous is not None and self._same_rows(previous, fresh):
                return previous.count()
            return replace_listings(self.listings_table, fresh, self.settings).count()

        def track():
            nonlocal appended
            obs = observations(snapshots)
            candidates = pr.latest_pair_changes(obs, self.settings, delivered_snapshots(snapshots))
            # Fixed before the append, after which none of them would be unrecorded.
            work_root(self.spark)
            appended = pr.unrecorded_price_changes(candidates, self.history()).checkpoint()
            append_rows(appended, self.history_path, ["change_date"])
            return appended.count()

        def analytics():
            listings = self.listings_table.read()
            prepared = pp.prepared_rows(listings, run_date, self.settings)
            sold = prepared.where(F.col("date_sold_valid").isNotNull()).select("id")
            hist = self.history()
            drops = sg.listing_price_drop(hist, sold) if hist is not None else None
            report = sg.segment_report(prepared, drops, run_date, self.settings)
            current = self.report_table.read()
            if current is not None and self._same_rows(current, report):
                return current.count()
            publish_report(self.report_table, report)
            published = self.report_table.read()
            return published.count() if published is not None else None

        step("merge", merge)
        step("transform", transform)
        step("price_tracking", track)
        step("analytics", analytics)

        failed = [r for r in results if r.status != "ok"]
        newest = attempt(lambda: delivered_snapshots(snapshots).agg(F.max("snapshot_date")).first()[0])
        stats = run_statistics_row(
            self.spark,
            run_date,
            attempt(self.store.lifecycle),
            attempt(self.listings_table.read),
            processed,
            appended,
            newest,
            attempt(self.report_table.read),
            "failed" if failed else "success",
            ",".join(r.step for r in results),
            time.monotonic() - started,
            "; ".join(r.error for r in failed if r.error) or None,
        )
        append_rows(stats, self.stats_path)
        return results

    @staticmethod
    def _same_rows(a: DataFrame, b: DataFrame) -> bool:
        cols = [c for c in b.columns if c in a.columns]
        return a.select(*cols).exceptAll(b.select(*cols)).isEmpty() and b.select(*cols).exceptAll(
            a.select(*cols)
        ).isEmpty()


def results_frame(spark: SparkSession, results: list[StepResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.step, r.status, r.output_rows) for r in results], "step string, status string, output_rows bigint"
    )


def report_as_of(run_date: dt.date) -> dt.date:
    return as_of_date(run_date)
