"""Comparable sales, vehicle histories, seller reactions and the report's backtest."""

import datetime as dt
import random

from pyspark.sql import functions as F

from lotwatch.operators import market as mk
from lotwatch.operators import vehicles
from lotwatch.operators.comparables import comparable_sales
from lotwatch.plans import history, outcomes
from lotwatch.plans.inputs import Inputs
from lotwatch.sources.snapshots import snapshots_between

D = dt.date
PREPARED = "id long, manufacturer string, model string, fuel string, gearbox string, model_year int, mileage double, date_sold_valid date"


def all_pairs(cars):
    """Every unsold car against every sold one."""
    out = set()
    for id_, *same, year, mileage, sold in cars:
        if sold or mileage in (None, -1, 9_999_999) or None in same:
            continue
        found = []
        for other, *also, its_year, its_mileage, its_sale in cars:
            if its_sale and also == same and abs(its_year - year) <= 1 and its_mileage not in (None, -1, 9_999_999):
                found.append((abs(its_mileage - mileage), -its_sale.toordinal(), other, its_sale, its_mileage - mileage))
        out |= {(id_, rank, other, sale, diff) for rank, (_, _, other, sale, diff) in enumerate(sorted(found)[:5], 1)}
    return out


def test_comparable_sales_match_all_pairs(spark):
    """One group holds most cars, many share a mileage, and many a day of sale."""
    rng = random.Random(2)
    cars = []
    for i in range(900):
        model = "x" if rng.random() < 0.7 else rng.choice(["y", "z", None])
        mileage = rng.choice([None, -1.0, 9_999_999.0, float(rng.randrange(12)), float(rng.randrange(200))])
        sold = D(2026, 10, rng.randrange(1, 9)) if rng.random() < 0.6 else None
        cars.append((i, "A", model, rng.choice(["petrol", "petrol", None]), "manual", rng.randrange(2015, 2021), mileage, sold))
    prices = spark.createDataFrame([(i, i * 100) for i in range(0, 900, 2)], "id long, price long")
    got = comparable_sales(spark.createDataFrame(cars, PREPARED), prices).collect()
    assert {tuple(r)[:5] for r in got} == all_pairs(cars) and len(got) == len(all_pairs(cars)) > 500
    assert all(r.last_price == (None if r.sold_id % 2 else r.sold_id * 100) for r in got)


def test_vehicle_numbers_are_cleaned(spark):
    # Made-up vehicle numbers, some deliberately malformed.
    given = {
        "wvw zzz-1kz6w612305": "WVWZZZ1KZ6W612305", "WVWZZZ1KZ6W61230": None, "WVWZZZ1KZ6W61230O": None, "0" * 17: None, None: None, "": None,
    }
    rows = spark.createDataFrame([(v,) for v in given], "vin string").select("vin", vehicles.clean_vin("vin").alias("clean")).collect()
    assert {r.vin: r.clean for r in rows} == given


def test_resale_history(spark):
    """An overlapping offer, a rollback, an offer after one still active, and a repeated id."""
    a, b = "WVWZZZ1KZ6W612305", "TMBZZZ1Z0C2000001"  # made up for this test
    seller = '{{"id": {}}}'.format
    rows = [
        (1, "100000.0", "50000", D(2026, 1, 1), D(2026, 2, 1), seller(7)),
        (1, "90000.0", "-1", D(2026, 1, 3), D(2026, 2, 5), None),
        (2, "120000", "40000", D(2026, 2, 1), D(2026, 3, 1), seller(8)),
        (3, None, "9999999", D(2026, 4, 1), None, None),
        (4, "80000", "60000", D(2026, 5, 1), None, seller(8)),
        (5, "5000", "10", D(2026, 5, 1), None, None),
        (6, "5000", "10", D(2026, 5, 1), None, None),
    ]
    schema = "id long, price string, tachometer string, date_added date, date_sold date, premise_data string"
    offers = vehicles.listing_offers(spark.createDataFrame(rows, schema).withColumn("custom_id", F.lit(None).cast("string")))
    vins = spark.createDataFrame([(1, a), (2, a.lower()), (3, f"{a[:5]} {a[5:]}"), (4, a), (5, b), (6, "0" * 17), (9, b)], "id long, vin string")
    got = sorted(tuple(r) for r in vehicles.vehicle_resale_history(offers, vins).collect())
    assert got == [
        (a, 2, 1, 2, 7, 8, D(2026, 2, 1), -4, 30000.0, -10000.0, True),
        (a, 3, 2, 3, 8, None, D(2026, 4, 1), 31, None, None, None),
        (a, 4, 3, 4, None, 8, D(2026, 5, 1), None, None, None, None),
    ]


def test_sellers_and_their_first_cuts(spark):
    """Seller 1 cuts after 2 days and sells after 10, seller 2 after 4 and 20; 3 never cuts, 4 has nothing."""

    def day(n):
        return D(2026, 9, 1) + dt.timedelta(days=n)

    offers = [(1, 1, day(0), day(10)), (2, 1, day(0), None), (3, 2, day(0), day(20)), (4, 3, day(0), day(5)), (5, None, day(0), day(1))]
    cuts = [(1, 9, 8, day(-3)), (1, 9, 8, day(3)), (1, 8, 7, day(5)), (2, 9, 8, day(1)), (3, 8, 9, day(1)), (3, 9, 8, day(4)), (5, 9, 8, day(0))]
    frames = (
        spark.createDataFrame(offers, "id long, premise_id long, date_added date, date_sold date"),
        spark.createDataFrame(cuts, "id long, old_price int, new_price int, change_date date"),
    )

    def result(*ids):
        premises = spark.createDataFrame([(i,) for i in ids], "premise_id long")
        return {tuple(r)[:-1]: r.correlation for r in mk.seller_response_to_cuts(*frames, premises).collect()}

    got = result(1, 2, 3, 4)
    assert set(got) == {(1, 2, 2, 2.0, 1, 10.0), (2, 1, 1, 4.0, 1, 20.0), (3, 1, 0, None, 1, 5.0), (4, 0, 0, None, 0, None)}
    assert all(abs(c - 1) < 1e-9 for c in got.values())
    assert set(result(1, 3, 4).values()) == {None}


def test_later_snapshots_change_outcomes_but_no_group(spark, sf001):
    whole = Inputs(spark, sf001)
    day = whole.newest_date - dt.timedelta(days=20)

    def backtest(last_seen):
        own = Inputs(spark, sf001)
        own.snapshots = snapshots_between(whole.snapshots, until=last_seen).drop("snapshot_date")
        past = outcomes.pr.stored_and_new_history(own.price_log, own.events)
        return {tuple(r)[1:4]: r.sold_14d for r in history.report_backtest(own.listings, own.obs, past, day, day, own.settings, own.dates).collect()}

    full, short = backtest(None), backtest(day)
    assert full.keys() == short.keys() and sum(full.values()) > 0 and not any(short.values())


def test_backtest_outcomes_equal_a_lifecycle_of_that_day(spark, sf001):
    inp = Inputs(spark, sf001)
    day = inp.newest_date - dt.timedelta(days=14)
    got = outcomes.report_backtest(spark, sf001).where(F.col("snapshot_date") == F.lit(day)).agg(F.sum("listings"), F.sum("sold_14d")).first()
    past = Inputs(spark, sf001)
    past.obs = inp.obs.where(F.col("snapshot_date") <= F.lit(day))
    unsold = past.prepared(day + dt.timedelta(days=1)).where("date_sold_valid is null").select("id")
    sold = inp.lifecycle.where("date_sold is not null").select("id").distinct()
    assert tuple(got) == (unsold.count(), unsold.join(sold, "id").count())
