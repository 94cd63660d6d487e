"""Ready-to-run jobs over a data folder, one per report or check.

Each job takes ``(spark, data_dir)``, reads the input tables of that folder
and returns a DataFrame. Jobs that maintain tables write them under a fresh
folder in the session's shared work root and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions.json_fields import json_text_field
from lotwatch.functions.serialize import nested_to_json
from lotwatch.operators import lifecycle as lc
from lotwatch.operators import market as mk
from lotwatch.operators import prepare as pp
from lotwatch.operators import prices as pr
from lotwatch.operators import quality as qc
from lotwatch.operators import segments as sg
from lotwatch.operators import standardize as st
from lotwatch.plans.inputs import Inputs
from lotwatch.plans.store import LifecycleStore
from lotwatch.sources import snapshots as sn
from lotwatch.sources.storage import append_rows, new_run_folder, path_exists, work_root

log = logging.getLogger("lotwatch")

SEG = sg.SEG


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


# ------------------------------------------------------------ sources


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated snapshot rows; skipped undated names are logged with their row counts."""
    inp = Inputs(spark, data_dir)
    for r in sn.skipped_snapshot_names(inp.snapshots).collect():
        log.warning("skipped snapshot %s with %d rows: not a dated name", r["snapshot_name"], r["rows"])
    return sn.scan_snapshots(inp.snapshots).select(
        "snapshot_date", "snapshot_name", "id", "price", "name", "scraped_at"
    )


def pending_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    through = inp.state.agg(F.greatest(F.max("date_added"), F.max("date_sold")).alias("_t"))
    return sn.pending_snapshots(inp.calendar.crossJoin(F.broadcast(through)), F.col("_t"))


def snapshot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw rows; write quarantined and clean rows to separate tables."""
    inp = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "snapshot_quarantine")
    classified = sn.classify_snapshot_rows(inp.snapshots).checkpoint()
    classified.where("reason is null").drop("reason").write.parquet(f"{folder}/clean")
    classified.where("reason is not null").write.parquet(f"{folder}/quarantine")
    return sn.quarantine_counts(spark.read.parquet(f"{folder}/quarantine"))


# ------------------------------------------------------------ lifecycle


def lifecycle_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold all dated snapshots into a fresh store; returns the committed lifecycle."""
    inp = Inputs(spark, data_dir)
    for r in sn.skipped_snapshot_names(inp.snapshots).collect():
        log.warning("skipped snapshot %s with %d rows: not a dated name", r["snapshot_name"], r["rows"])
    store = LifecycleStore(spark, new_run_folder(spark, "lifecycle"))
    result = store.apply_pending(inp.snapshots, inp.calendar, _now())
    cols = [
        "internal_id", "id", "name", "price", "tachometer", "manufacturing_date", "manufacturer_data",
        "model_data", "fuel_data", "gearbox_data", "category_data", "locality_data", "premise_data",
        "date_added", "date_sold",
    ]
    return result.lifecycle.select(*cols)


def lifecycle_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    store = LifecycleStore(spark, new_run_folder(spark, "lifecycle"))
    store.seed(inp.state)
    result = store.apply_pending(inp.snapshots, inp.calendar, _now())
    return result.lifecycle.select("internal_id", "id", "name", "price", "date_added", "date_sold")


def merge_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the first snapshot after the stored state to that state."""
    inp = Inputs(spark, data_dir)
    _, name = inp.first_pending
    store = LifecycleStore(spark, new_run_folder(spark, "lifecycle"))
    store.seed(inp.state)
    result = store.apply_pending(inp.snapshots, inp.calendar, _now(), only=[name])
    return result.lifecycle.select("internal_id", "id", "price", "date_added", "date_sold")


def new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    day, name = inp.first_pending
    return lc.new_listings(inp.state, inp.snapshot_obs(name), day).select("id", "price", "name", "date_added")


def sold_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    day, name = inp.first_pending
    return lc.sold_listings(inp.state, inp.snapshot_obs(name), day)


def reactivated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    _, name = inp.first_pending
    return lc.reactivated_listings(inp.state, inp.snapshot_obs(name))


def snapshot_flow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lc.snapshot_flow_counts(Inputs(spark, data_dir).obs)


def listing_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lc.listing_episodes(Inputs(spark, data_dir).obs)


def listing_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return lc.listing_version_history(Inputs(spark, data_dir).obs)


def ledger_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after a full backfill from an empty ledger, then a rerun."""
    inp = Inputs(spark, data_dir)
    store = LifecycleStore(spark, new_run_folder(spark, "lifecycle"))
    store.apply_pending(inp.snapshots, inp.calendar, _now())
    rerun = store.apply_pending(inp.snapshots, inp.calendar, _now())
    return rerun.ledger


def check_ledger_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    store = LifecycleStore(spark, new_run_folder(spark, "lifecycle"))
    result = store.apply_pending(inp.snapshots, inp.calendar, _now())
    return qc.check_ledger_coverage(result.ledger, inp.calendar)


def refresh_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    store = LifecycleStore(spark, new_run_folder(spark, "lifecycle"))
    store.seed(inp.state)
    merged = store.apply_pending(inp.snapshots, inp.calendar, _now()).lifecycle
    return lc.refresh_delta(inp.state, merged)


def late_snapshot_rejection(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    status = lc.late_snapshot_status(inp.calendar, inp.state_through)
    for r in status.where(F.col("status") == "rejected_late").collect():
        log.warning("snapshot %s arrived late; a rebuild in date order applies it", r["snapshot_name"])
    return status


# ------------------------------------------------------------ transform


def json_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.json_attributes(Inputs(spark, data_dir).lifecycle)


def title_engine_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.title_attributes(Inputs(spark, data_dir).lifecycle).select("internal_id", "motor")


def title_power(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.title_attributes(Inputs(spark, data_dir).lifecycle).select("internal_id", "power")


def title_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.title_attributes(Inputs(spark, data_dir).lifecycle).select("internal_id", "equipment")


def standardize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the listings table in full, report its changed keys and failed checks, and return it."""
    from lotwatch.plans.daily_run import replace_listings
    from lotwatch.sources.storage import VersionedTable

    inp = Inputs(spark, data_dir)
    table = VersionedTable(spark, new_run_folder(spark, "listings"))
    table.commit({"data": st.standardize_listings(inp.state)})
    return replace_listings(table, inp.listings, inp.settings)


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    out = pp.coerce_types(Inputs(spark, data_dir).state)
    return out.select(
        "internal_id", "id", "price", "mileage", "cebia", "manuf_date", "model_year", "date_added", "date_sold"
    )


def serialize_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Inputs(spark, data_dir).premises
    seller = F.struct(
        F.col("premise_id").alias("id"), "name", "kind", "region", "website", "is_verified"
    )
    return p.select(
        "premise_id",
        nested_to_json(seller).alias("seller_json"),
        nested_to_json(F.array("kind", "region")).alias("tags_json"),
    )


def replace_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write listings from the stored state, then replace them from the backfill."""
    from lotwatch.operators.standardize import standardize_listings as std
    from lotwatch.sources.storage import VersionedTable

    inp = Inputs(spark, data_dir)
    table = VersionedTable(spark, new_run_folder(spark, "listings"))
    table.commit({"data": std(inp.state)})
    table.commit({"data": inp.listings})
    return table.read().select("internal_id", "id", "price", "date_added", "date_sold")


# ------------------------------------------------------------ prices


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes between the two newest snapshots."""
    inp = Inputs(spark, data_dir)
    (d_old, n_old), (d_new, n_new) = inp.dated_snapshots[-2], inp.dated_snapshots[-1]
    return pr.price_changes(inp.snapshot_obs(n_old), inp.snapshot_obs(n_new), d_new, inp.settings)


def price_history_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).events


def unrecorded_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return pr.unrecorded_price_changes(inp.events, inp.price_log)


def _history_table(spark: SparkSession, inp: Inputs) -> str:
    folder = new_run_folder(spark, "price_history")
    path = f"{folder}/price_history"
    append_rows(pr._as_event(inp.price_log), path, ["change_date"])
    return path


def _stored_history(spark: SparkSession, inp: Inputs, path: str) -> DataFrame:
    """The price history so far; no rows before anything was appended."""
    if not path_exists(spark, path):
        return pr._as_event(inp.price_log).limit(0)
    return spark.read.parquet(path)


def append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append unrecorded events to a history seeded with the stored log, twice."""
    inp = Inputs(spark, data_dir)
    path = _history_table(spark, inp)
    for _ in range(2):
        stored = _stored_history(spark, inp, path)
        append_rows(pr.unrecorded_price_changes(inp.events, stored), path, ["change_date"])
    return _stored_history(spark, inp, path).select(*pr.HISTORY_COLUMNS)


def track_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily job: newest pair of snapshots, unrecorded events appended; rerun adds nothing."""
    inp = Inputs(spark, data_dir)
    path = _history_table(spark, inp)
    run_folder = new_run_folder(spark, "price_tracking")
    candidates = pr.latest_pair_changes(inp.obs, inp.settings, inp.dates)
    todo = pr.unrecorded_price_changes(candidates, _stored_history(spark, inp, path))
    todo.write.parquet(f"{run_folder}/appended")
    appended = spark.read.parquet(f"{run_folder}/appended")
    append_rows(appended, path, ["change_date"])
    # A second run the same day finds every event recorded and appends nothing.
    rerun = pr.unrecorded_price_changes(candidates, _stored_history(spark, inp, path))
    append_rows(rerun, path, ["change_date"])
    for r in qc.check_price_events(_stored_history(spark, inp, path), inp.settings).collect():
        if r["violations"]:
            log.warning("price history check %s (%s): %d rows", r["check"], r["severity"], r["violations"])
    return appended.select(*pr.HISTORY_COLUMNS)


def price_log_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    clean, quarantined = pr.price_log_cleanup(inp.price_log, inp.settings)
    folder = new_run_folder(spark, "price_log_cleanup")
    quarantined.write.parquet(f"{folder}/quarantine")
    clean.write.partitionBy("change_date").parquet(f"{folder}/clean")
    return spark.read.schema(clean.schema).parquet(f"{folder}/clean").select(*pr.HISTORY_COLUMNS)


def _sold_ids(inp: Inputs) -> DataFrame:
    return inp.lifecycle.where(F.col("date_sold") <= F.lit(inp.as_of)).select("id").distinct()


def _history(inp: Inputs) -> DataFrame:
    return pr.stored_and_new_history(inp.price_log, inp.events)


def listing_price_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return sg.listing_price_drop(_history(inp), _sold_ids(inp))


def price_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.price_history_profile(Inputs(spark, data_dir).price_log)


def check_price_events(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return qc.check_price_events(inp.price_log, inp.settings)


def days_to_sale_after_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return pr.days_to_sale_after_cut(inp.events, inp.lifecycle, inp.as_of)


# ------------------------------------------------------------ state checks


def _state_run_date(inp: Inputs) -> dt.date:
    """The day of the first delivered snapshot, which the stored state precedes.

    Taken from the deliveries, not from the state, so that checks of the state
    notice dates past it and a state that has not moved for days.
    """
    return inp.dated_snapshots[0][0]


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from lotwatch.sources import tables as tb

    tables = {
        name: tb.try_read_table(spark, data_dir, name)
        for name in (tb.STATE, tb.PRICE_LOG, tb.SNAPSHOTS, tb.CALENDAR)
    }
    return qc.check_row_counts(spark, tables, must_have_rows=(tb.STATE, tb.SNAPSHOTS))


def check_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.check_duplicate_ids(Inputs(spark, data_dir).state)


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.check_required_fields(Inputs(spark, data_dir).state)


def check_lifecycle_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return qc.check_lifecycle_dates(inp.state, _state_run_date(inp))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.status_counts(Inputs(spark, data_dir).state)


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return qc.recent_activity(inp.state, _state_run_date(inp), inp.settings)


def check_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return qc.check_price_range(inp.state, inp.settings)


def quality_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for the stored state and the stored price log."""
    from lotwatch.sources import tables as tb

    inp = Inputs(spark, data_dir)
    counts = check_row_counts(spark, data_dir).where(F.col("table_name").isin(tb.STATE, tb.PRICE_LOG)).select(
        "table_name", F.lit("row_count").alias("check"), "severity", F.lit(None).cast("long").alias("violations")
    )
    events = qc.run_checks(inp.price_log, qc.price_event_checks(inp.settings), tb.PRICE_LOG)
    state = qc.state_checks(inp.state, _state_run_date(inp), inp.settings)
    return qc.quality_verdict(counts.unionByName(state).unionByName(events))


def listings_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of the listings table; a snapshot table that cannot be read is an error of its own."""
    from lotwatch.sources import tables as tb

    if tb.count_rows(tb.try_read_table(spark, data_dir, tb.SNAPSHOTS)) is None:
        return spark.createDataFrame(
            [("unreadable_table", "error", 1, "failed")], "check string, severity string, violations bigint, verdict string"
        )
    inp = Inputs(spark, data_dir)
    return qc.listings_quality_checks(inp.listings, inp.settings)


def snapshot_delivery_audit(spark: SparkSession, data_dir: str, checked_at: str = "2026-11-02 12:00:00") -> DataFrame:
    """What became of each agreed or delivered snapshot, as seen at ``checked_at``."""
    from lotwatch.sources import tables as tb

    inp = Inputs(spark, data_dir)
    return qc.snapshot_delivery_audit(tb.read_table(spark, data_dir, tb.SCHEDULE), inp.calendar, inp.snapshots, checked_at)


# ------------------------------------------------------------ preparation


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = pp.dedupe_latest(pp.coerce_types(Inputs(spark, data_dir).listings))
    return out.select("id", "internal_id", "price", "date_added", "date_sold")


def filter_market_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    out = pp.filter_market_scope(pp.dedupe_latest(pp.coerce_types(inp.listings)), inp.settings)
    return out.select("id", "internal_id", "price", "model_year", "date_added", "date_sold")


def _scoped(inp: Inputs) -> DataFrame:
    return pp.as_of_view(
        pp.filter_market_scope(pp.dedupe_latest(pp.coerce_types(inp.listings)), inp.settings), inp.as_of
    )


def as_of_view(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _scoped(Inputs(spark, data_dir))
    return out.select("id", "internal_id", "price", "date_added", "date_sold", "date_sold_valid")


def listing_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return pp.listing_durations(_scoped(inp), inp.run_date).select("id", "days_on_market", "days_on_sale_now")


def mileage_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).prepared().select(
        "id", "mileage", "mileage_band", "manufacturer", "model", "model_year", "fuel", "gearbox",
        "price", "date_added", "date_sold_valid", "days_on_market", "days_on_sale_now",
    )


# ------------------------------------------------------------ segments


def segment_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.segment_price_stats(Inputs(spark, data_dir).prepared())


def _tiered(inp: Inputs) -> DataFrame:
    return sg.assign_price_tier(inp.prepared())


def assign_price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tiered(Inputs(spark, data_dir)).select("id", "price", "cat1_limit", "cat2_limit", "price_tier")


def tier_quantile_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limits from listings built up to 2020 stand in for limits of other data."""
    p = Inputs(spark, data_dir).prepared()
    limits = sg.segment_price_stats(p.where(F.col("model_year") <= 2020))
    return sg.tier_quantile_fallback(p, limits)


def tier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.tier_sales(_tiered(Inputs(spark, data_dir)))


def segment_total_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.segment_total_sold(Inputs(spark, data_dir).prepared())


def segment_base_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.segment_base_metrics(Inputs(spark, data_dir).prepared())


def recommended_price(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return sg.recommended_price(_tiered(inp), inp.settings)


def liquidity_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return sg.liquidity_30d(inp.prepared(), inp.run_date, inp.settings)


def region_liquidity_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    out = sg.liquidity_30d(inp.prepared(), inp.run_date, inp.settings, by=["locality"])
    return out.select("locality", "total_count_30d", "sold_30d", "sell_ratio_30d")


def _drops(inp: Inputs) -> DataFrame:
    return sg.listing_price_drop(_history(inp), _sold_ids(inp))


def segment_price_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return sg.segment_price_drop(inp.prepared(), _drops(inp))


def cheap_tier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.cheap_tier_metrics(_tiered(Inputs(spark, data_dir)))


def max_buy_price(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    p = inp.prepared()
    stats = sg.segment_price_stats(p)
    return sg.max_buy_price(stats, sg.tier_sales(sg.assign_price_tier(p, stats)), inp.settings)


def segment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    tiered = _tiered(Inputs(spark, data_dir))
    return sg.segment_risk(sg.tier_sales(tiered), sg.cheap_tier_metrics(tiered))


def merge_segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight separate metric tables joined onto the segment list.

    All of them read the same prepared rows, so those are computed once and
    checkpointed to the shared folder before the branches fan out.
    """
    inp = Inputs(spark, data_dir)
    work_root(spark)
    prepared = inp.prepared().checkpoint()
    sold = prepared.where(F.col("date_sold_valid").isNotNull()).select("id")
    drops = sg.listing_price_drop(_history(inp), sold)
    return sg.merged_metric_tables(prepared, drops, inp.run_date, inp.settings)


def fill_metric_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.fill_metric_defaults(merge_segment_metrics(spark, data_dir))


def segment_report_frame(inp: Inputs) -> DataFrame:
    """The report plan: one pass over prepared rows joined to their price drops."""
    # Drops are computed for every listing with history and meet the prepared
    # rows in one join on id; only sold rows use them.
    drops = sg.listing_price_drop(_history(inp), None)
    return sg.segment_report(inp.prepared(), drops, inp.run_date, inp.settings)


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report if it is valid, record the run, and return what readers now see."""
    from lotwatch.plans.daily_run import publish_report as publish
    from lotwatch.plans.daily_run import run_statistics_row
    from lotwatch.sources.storage import VersionedTable

    inp = Inputs(spark, data_dir)
    started = time.monotonic()
    folder = new_run_folder(spark, "segment_report")
    report = segment_report_frame(inp)
    passed, current = publish(VersionedTable(spark, f"{folder}/report"), report)
    changes = pr.unrecorded_price_changes(inp.events.where(F.col("change_date") == F.lit(inp.newest_date)), inp.price_log)
    row = run_statistics_row(
        spark, inp.run_date, inp.lifecycle, inp.lifecycle, len(inp.dated_snapshots), changes, inp.newest_date, current,
        "success" if passed else "failed", "analytics", time.monotonic() - started, None if passed else "the report is not valid",
    )
    append_rows(row, f"{folder}/run_stats")
    return report.limit(0) if current is None else current


def purchase_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars on sale on the newest day at a price worth paying, with the margin to expect."""
    inp = Inputs(spark, data_dir)
    asking = inp.obs.where(F.col("snapshot_date") == F.lit(inp.newest_date)).groupBy("id").agg(F.min("price").cast("double").alias("asking_price"))
    return mk.purchase_shortlist(inp.prepared(), asking, segment_report_frame(inp), SEG)


def validate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.validate_report(segment_report_frame(Inputs(spark, data_dir)))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    freq = qc.category_frequencies(inp.listings, _tiered(inp))
    check = qc.fuel_variety_check(freq, inp.settings).first()
    if check["severity"] == "warning":
        log.warning("%d distinct fuel values, more than %d", check["fuel_values"], inp.settings.max_fuel_values)
    return freq


def approx_segment_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.approx_segment_price_quantiles(Inputs(spark, data_dir).prepared())


# ------------------------------------------------------------ market


def daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return mk.daily_market_summary(inp.obs, lc.snapshot_flow_counts(inp.obs), inp.dates)


def weekly_make_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return mk.weekly_make_price_trend(inp.obs, inp.settings)


def approx_daily_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.approx_daily_distinct_listings(Inputs(spark, data_dir).obs)


def dealer_inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return mk.dealer_inventory_report(inp.lifecycle, inp.premises)


def seller_price_cut_share(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return mk.seller_price_cut_share(inp.lifecycle, inp.events, inp.premises)


def time_on_market_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return mk.time_on_market_survival(inp.lifecycle, F.lit(inp.newest_date))


def relisted_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return mk.relisted_vehicles(inp.lifecycle, inp.settings)


def near_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return mk.near_duplicate_listings(inp.lifecycle, inp.obs)


def dealer_pricing_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: its active asking prices relative to their segments' mean prices."""
    inp = Inputs(spark, data_dir)
    return mk.dealer_pricing_position(inp.prepared(), inp.lifecycle, list(inp.settings.segment_key))


def region_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and segment: mean asking price as a percentage of the national segment mean."""
    return sg.region_price_index(Inputs(spark, data_dir).prepared())


def stock_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: active stock by days on sale, and the share unsold over 90 days."""
    return sg.stock_age_profile(Inputs(spark, data_dir).prepared())


def model_year_depreciation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per make and model: mean price by model year and the loss per year of age."""
    return mk.model_year_depreciation(Inputs(spark, data_dir).prepared())


def price_cut_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: days to sale of sales cut in price against uncut sales."""
    inp = Inputs(spark, data_dir)
    return sg.price_cut_effect(inp.prepared(), _history(inp))


def manufacturer_of(col: str = "manufacturer_data"):
    return json_text_field(col, "name")


# ------------------------------------------------------------ publishing and runs


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, validate and promote the report; the output is what readers now see."""
    from lotwatch.plans.daily_run import publish_report as publish
    from lotwatch.sources.storage import VersionedTable

    table = VersionedTable(spark, new_run_folder(spark, "segment_report"))
    report = segment_report_frame(Inputs(spark, data_dir))
    _, current = publish(table, report)
    return (report.limit(0) if current is None else current).select(*SEG, "recommended_price", "risk_score", "snapshot_date")


def run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One appended statistics row for a backfill-based daily run.

    Tables that cannot be read leave their figures empty, and the run counts as
    failed. Without readable snapshots the delivery calendar gives the run date.
    """
    from lotwatch.plans.daily_run import attempt, run_statistics_row

    inp = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "run_stats")
    newest = attempt(lambda: inp.newest_date)
    delivered = newest or attempt(lambda: inp.calendar.agg(F.max("snapshot_date")).first()[0])
    figures = {
        "lifecycle": attempt(lambda: inp.lifecycle),
        "listings": attempt(lambda: inp.listings),
        "price changes": attempt(lambda: pr.unrecorded_price_changes(pr.latest_pair_changes(inp.obs, inp.settings, inp.dates), inp.price_log)),
        "report": attempt(lambda: segment_report_frame(inp)),
    }
    missing = [name for name, figure in figures.items() if figure is None]
    row = run_statistics_row(
        spark,
        delivered + dt.timedelta(days=1) if delivered else None,
        figures["lifecycle"],
        figures["listings"],
        len(inp.dated_snapshots) if newest else None,
        figures["price changes"],
        newest,
        figures["report"],
        "failed" if missing else "success",
        "merge,transform,price_tracking,analytics",
        0.0,
        f"not available: {', '.join(missing)}" if missing else None,
    )
    append_rows(row, f"{folder}/run_stats")
    return spark.read.parquet(f"{folder}/run_stats").select(
        "run_date", "merged_total", "merged_active", "merged_sold", "standart_total", "standart_active",
        "standart_sold", "snapshots_processed", "price_changes_today", "analytics_groups", "status",
        "duration_seconds",
    )


def daily_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily run on a fresh warehouse seeded with the stored state and log."""
    from lotwatch.plans.daily_run import DailyRun, results_frame

    inp = Inputs(spark, data_dir)
    run = DailyRun(spark, new_run_folder(spark, "warehouse"), inp.settings)
    run.seed(inp.state, inp.price_log)
    results = run.run(inp.snapshots, inp.calendar, inp.run_date)
    return results_frame(spark, results)


def daily_run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the tables that the steps of a whole daily run left behind."""
    from lotwatch.plans.daily_run import DailyRun

    inp = Inputs(spark, data_dir)
    run = DailyRun(spark, new_run_folder(spark, "warehouse"), inp.settings)
    run.seed(inp.state, inp.price_log)
    run.run(inp.snapshots, inp.calendar, inp.run_date)
    return spark.createDataFrame(run.checks, "step string, errors bigint, warnings bigint, verdict string")


def segment_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report as published on each day of the newest snapshot's month."""
    from lotwatch.plans.history import segment_report_history as history_job

    inp = Inputs(spark, data_dir)
    last = inp.newest_date
    return history_job(inp.listings, inp.obs, _history(inp), last.replace(day=1), last, inp.settings, inp.dates)


def segment_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day changes of the published report over the newest snapshot's month."""
    from lotwatch.plans.history import report_changes

    inp = Inputs(spark, data_dir)
    # The comparison reads the history three times; it is built once.
    work_root(spark)
    history = segment_report_history(spark, data_dir).checkpoint()
    return report_changes(history, settings=inp.settings)


# ------------------------------------------------------------ models


def price_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fair price for unsold listings; the held-out error is logged with its baseline."""
    from lotwatch.operators.models import price_estimator as estimate

    # Training, held-out scoring and estimation all read the prepared rows:
    # compute them once and cut the lineage in the shared checkpoint folder.
    work_root(spark)
    result = estimate(Inputs(spark, data_dir).prepared().checkpoint())
    err = result.holdout_error.first()
    log.warning(
        "price estimator on %d held-out sales: median relative error %.4f (segment-mean baseline %.4f)",
        err["holdout_rows"], err["model_median_rel_error"] or float("nan"), err["baseline_median_rel_error"] or float("nan"),
    )
    return result.estimates


def sale_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from lotwatch.operators.models import sale_probability_model as model

    inp = Inputs(spark, data_dir)
    work_root(spark)
    return model(inp.listings.checkpoint(), inp.events, inp.newest_date).estimates
