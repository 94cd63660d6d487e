"""Old versions go and come back, listings report their changes, and failed runs are recorded."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotwatch.operators import lifecycle as lc
from lotwatch.operators import market as mk
from lotwatch.operators import prices as pr
from lotwatch.plans import queries, versions
from lotwatch.plans.daily_run import DailyRun, publish_report, replace_listings
from lotwatch.plans.history import last_sighting_by_day, segment_report_history
from lotwatch.plans.inputs import Inputs
from lotwatch.plans.store import LifecycleStore
from lotwatch.sources.storage import VersionedTable, new_run_folder, path_exists

D = dt.date


def test_a_table_keeps_its_newest_versions(spark):
    root = new_run_folder(spark, "test_retention")
    table = VersionedTable(spark, root, keep=3)
    first = table.commit({"data": spark.range(1)})
    reading = table.read()
    for n in range(2, 6):
        table.commit({"data": spark.range(n)})
        if n == 3:
            assert reading.count() == 1  # three versions on, this reader still has its own
    assert table.committed_versions() == [3, 4, 5] and not path_exists(spark, table.part_path(first, "data"))
    table.restore(4)
    assert table.read().count() == 4
    table.commit({"data": spark.range(6)})
    assert table.read().count() == 6
    with pytest.raises(ValueError):
        table.restore(1)


def test_versions_of_earlier_runs_are_listed_but_left(spark):
    root = new_run_folder(spark, "test_retention")
    for n in range(1, 4):
        VersionedTable(spark, root).commit({"data": spark.range(n)})
    table = VersionedTable(spark, root, keep=1)
    table.commit({"data": spark.range(9)})
    assert table.expired_versions() == [1, 2, 3] == table.committed_versions()[:3]


def test_lifecycle_versions_equal_merges_up_to_their_day(spark, data_root):
    d = f"{data_root}/sf0.001"
    rows = {r.snapshot_date: r for r in versions.lifecycle_versions(spark, d).collect()}
    inp = Inputs(spark, d)
    days = [day for day, _ in inp.dated_snapshots]
    assert sorted(rows) == days[-7:] and [r.is_current for _, r in sorted(rows.items())] == [False] * 6 + [True]
    store = LifecycleStore(spark, new_run_folder(spark, "test_lifecycle"))
    store.seed(inp.state)
    until = [name for day, name in inp.dated_snapshots if day <= days[-4]]
    merged = store.apply_pending(inp.snapshots, inp.calendar, dt.datetime(2026, 1, 1), only=until).lifecycle
    assert (rows[days[-4]].listings, rows[days[-4]].active) == (merged.count(), merged.where("date_sold is null").count())


def test_a_second_listings_refresh_shows_its_changed_keys(spark):
    def listings(*keys):
        rows = [(k, k, 50_000.0, D(2026, 9, 1), "a", "b", "c") for k in keys]
        return spark.createDataFrame(rows, "internal_id long, id long, price double, date_added date, manufacturer string, model string, fuel string")

    table = VersionedTable(spark, new_run_folder(spark, "test_listings"))
    replace_listings(table, listings(1, 2))
    replace_listings(table, listings(2, 3, 4))
    assert {tuple(r) for r in table.read("changes").collect()} == {(1, "removed"), (3, "added"), (4, "added")}


def test_a_run_over_unreadable_snapshots_is_recorded(spark, data_root, tmp_path):
    inp = Inputs(spark, f"{data_root}/sf0.001")
    broken = spark.read.schema(inp.snapshots.schema).parquet(f"{data_root}/sf0.001/listing_snapshots.parquet")
    broken = broken.withColumn("snapshot_name", F.raise_error(F.lit("made-up fault for this test")).cast("string"))
    run = DailyRun(spark, new_run_folder(spark, "test_warehouse"))
    run.seed(inp.state, inp.price_log)
    results = {r.step: r.status for r in run.run(broken, inp.calendar, inp.run_date)}
    assert results["merge"] == results["price_tracking"] == "failed"
    (row,) = spark.read.parquet(run.stats_path).collect()
    assert row.status == "failed" and row.merged_total == inp.state.count() and row.price_changes_today == 0


def test_statistics_without_readable_snapshots(spark, data_root, tmp_path):
    inp = Inputs(spark, f"{data_root}/sf0.001")
    for name in ("snapshot_calendar", "price_log", "listing_state"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    (tmp_path / "listing_snapshots.parquet").write_bytes(b"not a table, made up for this test")
    (row,) = queries.run_statistics(spark, str(tmp_path)).collect()
    assert row.run_date == inp.run_date and row.status == "failed" and row.price_changes_today == 0
    assert row.merged_total is row.standart_total is row.analytics_groups is row.snapshots_processed is None


def test_a_first_report_that_is_invalid_leaves_none(spark):
    table = VersionedTable(spark, new_run_folder(spark, "test_publish"))
    bad = spark.createDataFrame([("A", -1.0, 50.0)], "manufacturer string, recommended_price double, risk_score double")
    assert publish_report(table, bad) == (False, None)


def test_days_without_ids_belong_to_the_calendar(spark):
    """Day 2 has only rows without an id, and day 4 has no snapshot."""
    day = {n: D(2026, 9, n) for n in range(1, 6)}
    obs = spark.createDataFrame([(day[1], 1, 50_000), (day[3], 1, 60_000), (day[5], 1, 70_000)], "snapshot_date date, id long, price long")
    dates = spark.createDataFrame([(day[n],) for n in (1, 2, 3, 5)], "snapshot_date date")
    assert [r.change_date for r in pr.price_history_all_pairs(obs, dates=dates).collect()] == [day[5]]
    assert pr.price_history_all_pairs(obs).count() == 2
    assert pr.latest_pair_changes(obs.where("snapshot_date < '2026-09-04'"), dates=dates.where("snapshot_date < '2026-09-04'")).isEmpty()
    summary = {r.snapshot_date: (r.online, r.new, r.sold) for r in mk.daily_market_summary(obs, lc.snapshot_flow_counts(obs), dates).collect()}
    assert summary == {day[1]: (1, 1, 0), day[2]: (0, 0, 0), day[3]: (1, 0, 0), day[5]: (1, 0, 0)}


def test_report_history_skips_days_without_a_snapshot(spark, data_root):
    inp = Inputs(spark, f"{data_root}/sf0.001")
    days = [day for day, _ in inp.dated_snapshots]
    obs = inp.obs.where(F.col("snapshot_date") != F.lit(days[-3]))
    dates = inp.dates.where(F.col("snapshot_date") != F.lit(days[-3]))
    history = segment_report_history(inp.listings, obs, pr.stored_and_new_history(inp.price_log, inp.events), days[-4], days[-1], dates=dates)
    assert {r.snapshot_date for r in history.select("snapshot_date").distinct().collect()} == {days[-4], days[-2], days[-1]}
    assert last_sighting_by_day(obs, days[-4], days[-1]).select("snapshot_date").distinct().count() == 4
