"""Data-quality checks, returned as DataFrames rather than log lines.

Each check is a named condition with a severity (``error`` or ``warning``).
Scalar checks over one table are fused into a single aggregate, so a table is
scanned once however many checks run on it, and the per-check rows come from
``unpivot`` of that one-row aggregate.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions.coerce import lenient_number
from lotwatch.functions.json_fields import json_text_field
from lotwatch.settings import DEFAULT_SETTINGS, MarketSettings
from lotwatch.sources.snapshots import scan_snapshots
from lotwatch.sources.tables import count_rows

CHECK_SCHEMA = "table_name string, check string, severity string, violations bigint"


@dataclass(frozen=True)
class Check:
    name: str
    severity: str
    condition: Column

    def count(self) -> Column:
        return F.count_if(F.coalesce(self.condition, F.lit(False))).cast("long").alias(self.name)


def run_checks(df: DataFrame, checks: list[Check], table: str, label: str = "check") -> DataFrame:
    """All checks of one table in one scan; one row per check."""
    counts = df.agg(*[c.count() for c in checks])
    severities = F.create_map(*[x for c in checks for x in (F.lit(c.name), F.lit(c.severity))])
    rows = counts.unpivot([], [c.name for c in checks], label, "violations")
    return rows.select(
        F.lit(table).alias("table_name"),
        F.col(label),
        severities[F.col(label)].alias("severity"),
        F.col("violations").cast("long").alias("violations"),
    )


def required_field_checks(state: DataFrame) -> list[Check]:
    return [
        Check("id", "error", F.col("id").isNull()),
        Check("price", "error", F.col("price").isNull()),
        Check("date_added", "error", F.col("date_added").isNull()),
        Check("manufacturer", "warning", json_text_field("manufacturer_data", "name").isNull()),
        Check("model", "warning", json_text_field("model_data", "name").isNull()),
    ]


def lifecycle_date_checks(run_date: dt.date) -> list[Check]:
    return [
        Check("added_after_run_date", "warning", F.col("date_added") > F.lit(run_date)),
        Check("sold_before_added", "error", F.col("date_sold") < F.col("date_added")),
    ]


def check_required_fields(state: DataFrame) -> DataFrame:
    out = run_checks(state, required_field_checks(state), "listing_state", "field")
    return out.select("field", "severity", "violations")


def check_lifecycle_dates(state: DataFrame, run_date: dt.date) -> DataFrame:
    out = run_checks(state, lifecycle_date_checks(run_date), "listing_state")
    return out.select("check", "severity", "violations")


def check_duplicate_ids(df: DataFrame) -> DataFrame:
    """Every id stored more than once, with its row count."""
    return (
        df.groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select("id", "rows", F.lit("error").alias("severity"))
    )


def status_counts(df: DataFrame) -> DataFrame:
    """Total, active (no sale date) and sold rows."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(F.col("date_sold").isNull()).cast("long").alias("active"),
        F.count_if(F.col("date_sold").isNotNull()).cast("long").alias("sold"),
    )


def check_row_counts(spark: SparkSession, tables: dict[str, DataFrame | None], must_have_rows: tuple[str, ...]) -> DataFrame:
    """Row count per table; an unreadable table is an error with NULL rows."""
    rows = []
    for name, table in tables.items():
        n = count_rows(table)
        failed = n is None or (n == 0 and name in must_have_rows)
        rows.append((name, n, "error" if failed else "ok"))
    return spark.createDataFrame(rows, "table_name string, rows bigint, severity string")


def check_ledger_coverage(ledger: DataFrame, calendar: DataFrame) -> DataFrame:
    """Warn when the ledger has fewer rows than delivered snapshots (counts only)."""
    lr = ledger.agg(F.count(F.lit(1)).cast("long").alias("ledger_rows"))
    st = calendar.agg(F.count(F.lit(1)).cast("long").alias("snapshot_tables"))
    return lr.crossJoin(st).withColumn(
        "severity",
        F.when(F.col("ledger_rows") < F.col("snapshot_tables"), F.lit("warning")).otherwise(F.lit("ok")),
    )


def recent_activity(state: DataFrame, run_date: dt.date, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Additions per day since ``run_date - 7``, newest first; a warning row if none."""
    since = run_date - dt.timedelta(days=settings.recent_activity_days)
    per_day = (
        state.where(F.col("date_added") >= F.lit(since))
        .groupBy("date_added")
        .agg(F.count(F.lit(1)).cast("long").alias("added"))
    )
    none = per_day.agg(F.count(F.lit(1)).alias("_days")).where(F.col("_days") == 0).select(
        F.lit(None).cast("date").alias("date_added"),
        F.lit(0).cast("long").alias("added"),
        F.lit("warning").alias("severity"),
    )
    return per_day.withColumn("severity", F.lit("ok")).unionByName(none).orderBy(F.desc_nulls_last("date_added"))


def check_price_range(df: DataFrame, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Min, max and mean price over values that parse; never fails on bad text."""
    types = {f.name: f.dataType for f in df.schema.fields}
    price = lenient_number("price", types.get("price"))
    agg = df.agg(
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.avg(price).alias("avg_price"),
        F.count_if(F.col("price").isNotNull() & price.isNull()).cast("long").alias("unparseable"),
    )
    return agg.withColumn(
        "severity",
        F.when(F.col("min_price") < 0, F.lit("error"))
        .when(F.col("max_price") > settings.max_plausible_price, F.lit("warning"))
        .otherwise(F.lit("ok")),
    )


def category_frequencies(listings: DataFrame, tiered: DataFrame) -> DataFrame:
    """Non-NULL value counts of fuel, gearbox and price tier."""
    cats = listings.select(F.col("fuel").cast("string"), F.col("gearbox").cast("string")).unpivot(
        [], ["fuel", "gearbox"], "attribute", "value"
    )
    tiers = tiered.select(F.lit("price_tier").alias("attribute"), F.col("price_tier").cast("string").alias("value"))
    both = cats.unionByName(tiers).where(F.col("value").isNotNull())
    return both.groupBy("attribute", "value").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def fuel_variety_check(frequencies: DataFrame, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Warning row when there are more than 20 distinct fuel values."""
    n = frequencies.where(F.col("attribute") == "fuel").agg(F.count(F.lit(1)).cast("long").alias("fuel_values"))
    return n.withColumn(
        "severity", F.when(F.col("fuel_values") > settings.max_fuel_values, F.lit("warning")).otherwise(F.lit("ok"))
    )


def price_event_checks(settings: MarketSettings = DEFAULT_SETTINGS) -> list[Check]:
    o, n = F.col("old_price"), F.col("new_price")
    diff = F.abs(n - o)
    return [
        Check("negative_price", "error", (o < 0) | (n < 0)),
        Check("unchanged_price", "warning", o == n),
        Check("below_threshold", "warning", (diff > 0) & (diff < settings.min_price_change)),
    ]


def check_price_events(log: DataFrame, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    return run_checks(log, price_event_checks(settings), "price_log").select("check", "severity", "violations")


def validate_report(report: DataFrame) -> DataFrame:
    """Two error checks; ``passed`` is true on both rows when neither fires."""
    checks = [
        Check("negative_recommended_price", "error", F.col("recommended_price") < 0),
        Check("risk_score_out_of_range", "error", (F.col("risk_score") < 0) | (F.col("risk_score") > 100)),
    ]
    counts = report.agg(*[c.count() for c in checks])
    passed = (F.col(checks[0].name) + F.col(checks[1].name)) == 0
    rows = counts.withColumn("passed", passed).unpivot(["passed"], [c.name for c in checks], "check", "violations")
    severity = F.create_map(*[x for c in checks for x in (F.lit(c.name), F.lit(c.severity))])
    return rows.select("check", severity[F.col("check")].alias("severity"), "violations", "passed")


def quality_verdict(check_rows: DataFrame) -> DataFrame:
    """Per table: fired errors and warnings, and the verdict.

    ``check_rows`` has ``table_name, check, severity, violations``; a row fires
    when its severity is error or warning and its violations (if any) exceed 0.
    """
    fired = F.col("severity").isin("error", "warning") & (
        F.col("violations").isNull() | (F.col("violations") > 0)
    )
    agg = check_rows.groupBy("table_name").agg(
        F.count_if(fired & (F.col("severity") == "error")).cast("long").alias("errors"),
        F.count_if(fired & (F.col("severity") == "warning")).cast("long").alias("warnings"),
    )
    return agg.withColumn(
        "verdict",
        F.when(F.col("errors") > 0, F.lit("failed"))
        .when(F.col("warnings") > 0, F.lit("passed_with_warnings"))
        .otherwise(F.lit("passed")),
    )


def state_checks(state: DataFrame, run_date: dt.date, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every check of a lifecycle state but its row count, one row each."""
    name = F.lit("listing_state").alias("table_name")
    repeated = check_duplicate_ids(state).agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        name, F.lit("duplicate_ids").alias("check"), F.lit("error").alias("severity"), "violations"
    )
    activity = recent_activity(state, run_date, settings).agg(F.max("severity").alias("severity")).select(
        name, F.lit("recent_activity").alias("check"), "severity", F.lit(None).cast("long").alias("violations")
    )
    fields_and_dates = run_checks(state, required_field_checks(state) + lifecycle_date_checks(run_date), "listing_state")
    return repeated.unionByName(fields_and_dates).unionByName(activity)


LISTING_ERRORS = ("empty_table", "duplicate_ids", "missing_id", "missing_price", "missing_date_added", "negative_price")
LISTING_WARNINGS = ("missing_manufacturer", "missing_model", "very_high_price", "too_many_fuels")


def listings_quality_checks(listings: DataFrame, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Checks of the standardized listings table, one row each, all with the table's verdict."""
    missing = [F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in ("id", "price", "date_added", "manufacturer", "model")]
    counts = listings.agg(
        F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).cast("long").alias("empty_table"),
        *missing,
        F.count_if(F.col("price") < 0).alias("negative_price"),
        F.count_if(F.col("price") > settings.max_plausible_price).alias("very_high_price"),
    )
    repeated = check_duplicate_ids(listings.where("id is not null")).agg(F.count(F.lit(1)).alias("duplicate_ids"))
    n_fuels = F.count("fuel")
    fuels = listings.select("fuel").distinct().agg(
        F.when(n_fuels > settings.max_fuel_values, n_fuels).otherwise(0).cast("long").alias("too_many_fuels")
    )
    # Three tables of one row each.
    row = counts.crossJoin(repeated).crossJoin(fuels)
    verdict = (
        F.when(F.greatest(*LISTING_ERRORS) > 0, "failed").when(F.greatest(*LISTING_WARNINGS) > 0, "passed_with_warnings").otherwise("passed")
    )
    rows = row.withColumn("verdict", verdict).unpivot(["verdict"], [*LISTING_ERRORS, *LISTING_WARNINGS], "check", "violations")
    severity = F.when(F.col("check").isin(*LISTING_ERRORS), "error").otherwise("warning")
    return rows.select("check", severity.alias("severity"), "violations", "verdict")


def snapshot_delivery_audit(schedule: DataFrame, calendar: DataFrame, snapshots: DataFrame, checked_at: str) -> DataFrame:
    """Agreed, recorded and stored snapshots side by side, one row per day that has any of them."""
    agreed = schedule.select("snapshot_date", "due_at", F.lit(True).alias("agreed"))
    recorded = calendar.where("snapshot_date is not null").groupBy("snapshot_date").agg(
        F.min("arrived_at").alias("arrived_at"), F.lit(True).alias("recorded")
    )
    stored = scan_snapshots(snapshots).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows"))
    days = agreed.join(recorded, "snapshot_date", "full").join(stored, "snapshot_date", "full")
    unrecorded = F.col("recorded").isNull()
    status = (
        F.when(F.col("agreed").isNull(), "unscheduled")
        .when(unrecorded & F.col("rows").isNotNull(), "unrecorded")
        .when(unrecorded & (F.col("due_at") > F.lit(checked_at).cast("timestamp_ntz")), "pending")
        .when(unrecorded, "missing")
        .when(F.col("rows").isNull(), "empty")
        .when(F.col("arrived_at") > F.col("due_at"), "late")
        .otherwise("on_time")
    )
    return days.select("snapshot_date", "due_at", "arrived_at", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), status.alias("status"))
