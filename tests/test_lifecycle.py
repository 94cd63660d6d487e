"""Lifecycle, flow counts and price history on a hand-worked week of snapshots.

Six made-up listings over five snapshots (no snapshot on 2024-02-02; the
DDMMYYYY names do not sort in date order).
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotwatch.operators import lifecycle as lc
from lotwatch.operators import prices as pr
from lotwatch.sources.snapshots import observations, scan_snapshots, skipped_snapshot_names
from lotwatch.sources.storage import new_run_folder
from lotwatch.streaming.lifecycle_stream import StreamingLifecycle

D = dt.date
DAYS = [D(2024, 1, 30), D(2024, 1, 31), D(2024, 2, 1), D(2024, 2, 3), D(2024, 2, 4)]
# id -> price per day; "-" absent, None present with a NULL price
GRID = {
    1: [100000, 100000, 99000, 99000, 95000],
    2: [200000, 199001, 198002, "-", "-"],
    3: [300000, "-", 280000, 280000, 285000],
    4: [400000, "-", 400000, "-", "-"],
    5: ["-", "-", "-", "-", 500000],
    6: ["-", 60000, None, 50000, "-"],
}
SCHEMA = "snapshot_name string, id bigint, price bigint, name string, scraped_at timestamp_ntz"


def snapshot_rows(days=DAYS):
    rows = []
    for i, day in enumerate(DAYS):
        if day not in days:
            continue
        name = "listings_" + day.strftime("%d%m%Y")
        for lid, prices in GRID.items():
            if prices[i] != "-":
                rows.append((name, lid, prices[i], f"car {lid}", dt.datetime.combine(day, dt.time(3))))
    return rows


@pytest.fixture()
def raw(spark):
    extra = [
        ("listings_backup", 1, 1, "copy", dt.datetime(2024, 2, 1)),
        ("listings_31022024", 2, 2, "impossible", dt.datetime(2024, 2, 1)),
        ("listings_30012024", None, 5, "no id", dt.datetime(2024, 1, 30)),
    ]
    return spark.createDataFrame(snapshot_rows() + extra, SCHEMA)


def test_scan_skips_undated_names(raw):
    assert scan_snapshots(raw).count() == len(snapshot_rows()) + 1
    skipped = {r["snapshot_name"]: r["rows"] for r in skipped_snapshot_names(raw).collect()}
    assert skipped == {"listings_backup": 1, "listings_31022024": 1}


def test_backfill(raw):
    life = lc.lifecycle_backfill(observations(raw))
    got = {r["id"]: (r["price"], r["date_added"], r["date_sold"]) for r in life.collect()}
    assert got == {
        1: (100000, D(2024, 1, 30), None),
        2: (200000, D(2024, 1, 30), D(2024, 2, 3)),
        3: (300000, D(2024, 1, 30), None),
        4: (400000, D(2024, 1, 30), D(2024, 2, 3)),
        5: (500000, D(2024, 2, 4), None),
        6: (60000, D(2024, 1, 31), D(2024, 2, 4)),
    }
    assert sorted(r["internal_id"] for r in life.collect()) == [1, 2, 3, 4, 5, 6]


def test_flow_counts(raw):
    rows = lc.snapshot_flow_counts(observations(raw)).collect()
    got = {r["snapshot_date"]: (r["added"], r["sold"], r["reactivated"]) for r in rows}
    assert got == {
        D(2024, 1, 30): (4, 0, 0),
        D(2024, 1, 31): (1, 2, 0),
        D(2024, 2, 1): (0, 0, 2),
        D(2024, 2, 3): (0, 2, 0),
        D(2024, 2, 4): (1, 1, 0),
        None: (6, 5, 2),
    }


def test_all_pairs_and_latest_pair(raw):
    obs = observations(raw)
    events = {tuple(r) for r in pr.price_history_all_pairs(obs).select("id", "old_price", "new_price", "change_date").collect()}
    assert {(i, int(o), int(n), d) for i, o, n, d in events} == {
        (1, 100000, 99000, D(2024, 2, 1)),
        (1, 99000, 95000, D(2024, 2, 4)),
        (3, 280000, 285000, D(2024, 2, 4)),
    }
    latest = {(r["id"], r["change_date"]) for r in pr.latest_pair_changes(obs).collect()}
    assert latest == {(1, D(2024, 2, 4)), (3, D(2024, 2, 4))}


def test_episodes(raw):
    rows = lc.listing_episodes(observations(raw)).where(F.col("id").isin(3, 6)).collect()
    got = sorted((r["id"], r["episode"], r["first_date"], r["last_date"], r["dates_present"], r["ended"]) for r in rows)
    assert got == [
        (3, 1, D(2024, 1, 30), D(2024, 1, 30), 1, True),
        (3, 2, D(2024, 2, 1), D(2024, 2, 4), 3, False),
        (6, 1, D(2024, 1, 31), D(2024, 2, 3), 3, True),
    ]


@pytest.mark.parametrize("split", [1, 2, 3, 4])
def test_incremental_merge_equals_backfill(spark, raw, split):
    obs = observations(raw)
    early = obs.where(F.col("snapshot_date") <= F.lit(DAYS[split - 1]))
    late = obs.where(F.col("snapshot_date") > F.lit(DAYS[split - 1]))
    state = lc.lifecycle_backfill(early)
    merged, events = lc.merge_into_state(state, late, DAYS[split - 1])
    full = lc.lifecycle_backfill(obs)
    key = lambda df: sorted((r["id"], r["price"], r["date_added"], r["date_sold"]) for r in df.collect())
    assert key(merged) == key(full)
    keys = [r["internal_id"] for r in merged.collect()]
    assert len(keys) == len(set(keys))
    full_events = lc.flow_events(lc.presence(obs), lc.calendar_of(obs)).where(F.col("snapshot_date") > F.lit(DAYS[split - 1]))
    assert sorted(map(tuple, events.collect())) == sorted(map(tuple, full_events.collect()))


def test_single_snapshot_merge_parts(spark, raw):
    obs = observations(raw)
    state = lc.lifecycle_backfill(obs.where(F.col("snapshot_date") <= F.lit(DAYS[1])))
    snap = obs.where(F.col("snapshot_date") == F.lit(DAYS[2]))
    assert {r["id"] for r in lc.sold_listings(state, snap, DAYS[2]).collect()} == set()
    later = obs.where(F.col("snapshot_date") == F.lit(DAYS[4]))
    assert {r["id"] for r in lc.sold_listings(state, later, DAYS[4]).collect()} == {2, 6}
    assert {r["id"] for r in lc.reactivated_listings(state, snap).collect()} == {3, 4}
    assert lc.new_listings(state, snap, DAYS[2]).count() == 0


def test_empty_snapshot_sells_everything(spark, raw):
    obs = observations(raw)
    state = lc.lifecycle_backfill(obs.where(F.col("snapshot_date") <= F.lit(DAYS[0])))
    empty = obs.where(F.lit(False))
    sold = lc.sold_listings(state, empty, DAYS[1])
    assert sold.count() == 4


def test_surrogate_keys_follow_date_and_id(spark):
    rows = [(i, D(2024, 1, 1 + i % 3), "x") for i in range(200_000, 0, -7)]
    df = spark.createDataFrame(rows, "id bigint, date_added date, name string")
    keyed = lc.assign_surrogate_keys(df, 10).collect()
    order = sorted(keyed, key=lambda r: (r["date_added"], r["id"]))
    assert [r["internal_id"] for r in order] == list(range(11, 11 + len(rows)))


def test_late_snapshots(spark):
    cal = spark.createDataFrame(
        [("a", D(2024, 1, 1), dt.datetime(2024, 1, 2)), ("c", D(2024, 1, 3), dt.datetime(2024, 1, 4)),
         ("b", D(2024, 1, 2), dt.datetime(2024, 1, 5)), ("d", D(2024, 1, 4), dt.datetime(2024, 1, 5, 1))],
        "snapshot_name string, snapshot_date date, arrived_at timestamp_ntz",
    )
    got = {r["snapshot_name"]: (r["status"], r["high_water_date"]) for r in lc.late_snapshot_status(cal, D(2023, 12, 31)).collect()}
    assert got == {
        "a": ("applied", D(2023, 12, 31)),
        "c": ("applied", D(2024, 1, 1)),
        "b": ("rejected_late", D(2024, 1, 3)),
        "d": ("applied", D(2024, 1, 3)),
    }


def test_only_first_days_reach_the_join(spark):
    """Listings stay online for 40 days; the texts of the later days are left out where they are read."""
    ids = spark.range(100).withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(39))))
    obs = ids.select("id", F.date_add(F.lit(D(2024, 1, 1)), F.col("day") + (F.col("id") % 7).cast("int")).alias("snapshot_date"), F.lit("car").alias("name"))
    spans = lc.lifecycle_spans(obs)
    assert lc.likely_first_rows(obs, spans).count() < 200
    first = lc.first_day_rows(obs, spans)
    assert first.count() == 100 and first.where("snapshot_date <> date_added").isEmpty()


def test_sale_dates_of_repeated_rows_and_rows_without_id(spark):
    sold, day, later = D(2024, 1, 5), D(2024, 2, 1), D(2024, 2, 3)
    stored = [(1, None), (1, sold), (2, None), (2, None), (3, sold), (4, None), (None, None), (None, sold)]
    state = spark.createDataFrame([("text", *r) for r in stored], "name string, id bigint, date_sold date")
    spans = spark.createDataFrame([(1, later, None), (2, day, later)], "id bigint, last_seen date, date_sold date")
    got = lc.with_new_sale_dates(state, spans, spark.createDataFrame([(day,)], "_first_pending date"))
    assert got.columns == state.columns
    want = [(1, None), (1, None), (2, later), (2, later), (3, sold), (4, day), (None, day), (None, sold)]
    assert sorted(map(str, got.collect())) == sorted(str(r) for r in spark.createDataFrame([("text", *w) for w in want], state.schema).collect())


def test_stream_keeps_sightings_apart_from_texts(spark, raw):
    """The newest day first, then the others: stored texts are only replaced by those of earlier days."""
    stream = StreamingLifecycle(spark, new_run_folder(spark, "test_stream"))
    for batch, day in enumerate(reversed(DAYS)):
        stream.apply_batch(spark.createDataFrame(snapshot_rows([day]), SCHEMA), batch)
    assert "last_date" not in stream.table.read("rows").columns
    columns = ("internal_id", "id", "price", "name", "date_added", "date_sold")
    assert sorted(stream.lifecycle().select(*columns).collect()) == sorted(lc.lifecycle_backfill(observations(raw)).select(*columns).collect())
