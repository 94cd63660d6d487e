"""Steps around the tables: damaged files, snapshots in parts, versions, checks of the daily run."""

import datetime as dt

from pyspark.sql import functions as F

from lotwatch.operators import lifecycle as lc
from lotwatch.operators import prices as pr
from lotwatch.operators import quality as qc
from lotwatch.plans import queries as q
from lotwatch.plans.daily_run import DailyRun, replace_listings
from lotwatch.plans.inputs import Inputs
from lotwatch.sources.snapshots import observations
from lotwatch.sources.storage import VersionedTable, new_run_folder
from lotwatch.streaming.lifecycle_stream import StreamingLifecycle
from lotwatch.streaming.price_stream import StreamingPriceEvents


def test_damaged_and_missing_tables_are_errors(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/listing_snapshots.parquet")
    spark.range(0).write.parquet(f"{tmp_path}/price_log.parquet")
    (tmp_path / "listing_state.parquet").write_bytes(b"not a table, made up for this test")
    got = {r["table_name"]: (r["rows"], r["severity"]) for r in q.check_row_counts(spark, str(tmp_path)).collect()}
    assert got == {
        "listing_snapshots": (3, "ok"), "price_log": (0, "ok"), "listing_state": (None, "error"), "snapshot_calendar": (None, "error"),
    }


def test_streams_take_snapshots_in_parts(spark):
    """An undated snapshot comes first, two snapshots arrive in two parts each, one arrives late."""
    parts = [
        [("listings_backup", 9, 1)],
        [("listings_01092026", 1, 50_000)],
        [("listings_03092026", 1, 60_000), ("listings_03092026", 3, 10_000)],
        [("listings_01092026", 2, 70_000), ("listings_01092026", 1, 50_000)],
        [("listings_03092026", 2, 72_000)],
        [("listings_02092026", 1, 55_000)],
    ]

    def frame(rows):
        out = spark.createDataFrame(rows, "snapshot_name string, id long, price long")
        return out.withColumn("scraped_at", F.lit("2026-09-01").cast("timestamp_ntz"))

    life = StreamingLifecycle(spark, new_run_folder(spark, "test_lifecycle"))
    prices = StreamingPriceEvents(spark, new_run_folder(spark, "test_prices"))
    for i, rows in enumerate(parts):
        life.apply_batch(frame(rows), i)
        prices.apply_batch(frame(rows), i)
    obs = observations(frame([r for rows in parts for r in rows]))
    columns = ["id", "price", "date_added", "date_sold"]
    expected = lc.lifecycle_backfill(obs).select(*columns).collect()
    assert sorted(map(str, life.lifecycle().select(*columns).collect())) == sorted(map(str, expected))
    expected = pr.price_history_all_pairs(obs).collect()
    assert sorted(map(str, prices.events().collect())) == sorted(map(str, expected))
    assert len(expected) == 2


def test_listing_versions(spark):
    day = [dt.date(2026, 9, d) for d in range(1, 6)]
    rows = [(day[0], 1, 10), (day[1], 1, 10), (day[1], 1, None), (day[2], 1, 12), (day[4], 1, 12), (day[3], 2, None), (day[4], 2, None)]
    obs = spark.createDataFrame(rows, "snapshot_date date, id long, price long")
    obs = obs.withColumns({c: F.lit(None).cast("string") for c in ("name", "deal_type", "premise_data")}).withColumn("tachometer", F.lit(5))
    got = lc.listing_version_history(obs).select("id", "version", "valid_from", "valid_to", "price", "is_current").collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == [
        (1, 1, day[0], day[1], 10, False), (1, 2, day[2], day[2], 12, False), (1, 3, day[4], day[4], 12, True), (2, 1, day[3], day[4], None, True),
    ]


def test_listings_checks(spark):
    schema = "id long, internal_id long, price double, date_added date, manufacturer string, model string, fuel string"
    day = dt.date(2026, 9, 1)
    rows = [(1, 1, 5.0, day, "a", None, "x"), (1, 2, -1.0, day, "a", "b", "y"), (None, 3, None, None, None, None, None)]
    table = VersionedTable(spark, new_run_folder(spark, "test_listings"))
    stored = replace_listings(table, spark.createDataFrame(rows, schema))
    got = {r["check"]: (r["violations"], r["verdict"]) for r in qc.listings_quality_checks(stored).collect()}
    assert {v for _, v in got.values()} == {"failed"}
    assert {c: n for c, (n, _) in got.items()} == {
        "empty_table": 0, "duplicate_ids": 1, "missing_id": 1, "missing_price": 1, "missing_date_added": 1, "negative_price": 1,
        "missing_manufacturer": 1, "missing_model": 2, "very_high_price": 0, "too_many_fuels": 0,
    }
    empty = {r["check"]: r["violations"] for r in qc.listings_quality_checks(stored.limit(0)).collect()}
    assert len(empty) == 10 and empty.pop("empty_table") == 1 and not any(empty.values())


def test_daily_run_checks_each_step_and_repeats_nothing(spark, data_root):
    inp = Inputs(spark, f"{data_root}/sf0.001")
    run = DailyRun(spark, new_run_folder(spark, "test_warehouse"))
    run.seed(inp.state, inp.price_log)
    first = run.run(inp.snapshots, inp.calendar, inp.run_date)
    assert [r.status for r in first] == ["ok"] * 4
    assert [c[0] for c in run.checks] == ["merge", "transform", "price_tracking", "analytics"]
    again = {r.step: r.output_rows for r in run.run(inp.snapshots, inp.calendar, inp.run_date)}
    assert again["price_tracking"] == 0 and again["analytics"] == first[3].output_rows


def test_report_and_audits_on_stored_tables(spark, data_root):
    d = f"{data_root}/sf0.001"
    report = q.segment_report(spark, d)
    assert report.count() > 0 and len(report.columns) == 39
    assert q.standardize_listings(spark, d).count() > 0
    audit = q.snapshot_delivery_audit(spark, d)
    assert audit.count() == audit.select("snapshot_date").distinct().count() > 0
    assert q.purchase_shortlist(spark, d).where("asking_price > max_buy_price").isEmpty()
    assert q.snapshot_quarantine(spark, d).where("reason is null").isEmpty()
    assert q.quality_verdict(spark, d).count() == 2
