"""The one-plan report history equals reruns of the report on truncated input."""

import datetime as dt

import pytest
from frames import diff
from pyspark.sql import functions as F

from lotwatch.operators import lifecycle as lc
from lotwatch.operators import prepare as pp
from lotwatch.operators import prices as pr
from lotwatch.operators import segments as sg
from lotwatch.operators.standardize import standardize_listings
from lotwatch.plans import queries
from lotwatch.plans.history import report_changes
from lotwatch.plans.inputs import Inputs


@pytest.fixture(scope="module")
def history(spark, sf001):
    return queries.segment_report_history(spark, sf001).cache()


@pytest.mark.parametrize("offset", [0, 11, 29])
def test_day_equals_rerun(spark, sf001, history, offset):
    inp = Inputs(spark, sf001)
    day = inp.newest_date.replace(day=1) + dt.timedelta(days=offset)
    obs = inp.obs.where(F.col("snapshot_date") <= F.lit(day))
    run = day + dt.timedelta(days=1)
    prepared = pp.prepared_rows(standardize_listings(lc.lifecycle_backfill(obs)), run)
    hist = pr.stored_and_new_history(inp.price_log, pr.price_history_all_pairs(obs))
    drops = sg.listing_price_drop(hist, prepared.where(F.col("date_sold_valid").isNotNull()).select("id"))
    expected = sg.segment_report(prepared, drops, run)
    got = history.where(F.col("snapshot_date") == F.lit(day)).select(*expected.columns)
    extra, missing = diff([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], 4)
    assert not extra and not missing


def brute_force_changes(rows, key_len, threshold=5.0):
    """Changes between consecutive report days, by plain Python over all rows."""
    days = sorted({r[0] for r in rows})
    by_day = {d: {r[1:1 + key_len]: r[-1] for r in rows if r[0] == d} for d in days}
    out = []
    for prev, cur in zip(days, days[1:]):
        before, now = by_day[prev], by_day[cur]
        for k in now.keys() - before.keys():
            out.append((cur, prev, *k, "new"))
        for k in before.keys() - now.keys():
            out.append((cur, prev, *k, "vanished"))
        for k in now.keys() & before.keys():
            b, n = before[k], now[k]
            if b is not None and n is not None and b != 0 and abs(n - b) / b * 100 > threshold:
                out.append((cur, prev, *k, "moved"))
    return sorted(out, key=repr)


def test_report_changes_on_made_up_history(spark):
    d = [dt.date(2024, 3, i) for i in (1, 2, 4)]  # no report on the 3rd
    cols = ["manufacturer", "model", "model_year", "fuel", "gearbox", "mileage_band"]
    a = ("A", "x", 2020, "Nafta", None, "to_10k")  # a NULL key field still matches itself
    b = ("B", "y", 2021, "Benzín", "Manuální", "unknown")
    c = ("C", "z", 2022, None, None, "over_300k")
    rows = [
        (d[0], *a, 100000.0),
        (d[0], *b, 0.0),
        (d[1], *a, 104000.0),  # +4%: not moved
        (d[1], *b, 50000.0),  # from zero: no percentage, not moved
        (d[1], *c, 10.0),
        (d[2], *a, 120000.0),  # +15.4%: moved
        (d[2], *b, None),  # no recommendation: not moved
    ]
    df = spark.createDataFrame(
        rows,
        "snapshot_date date, manufacturer string, model string, model_year int, fuel string, gearbox string, "
        "mileage_band string, recommended_price double",
    )
    got = report_changes(df).select("report_date", "previous_date", *cols, "change").collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute_force_changes(rows, len(cols))
    assert {r["change"] for r in got} == {"new", "vanished", "moved"}


def test_report_changes_of_the_history(spark, history):
    cols = ["manufacturer", "model", "model_year", "fuel", "gearbox", "mileage_band"]
    rows = [tuple(r) for r in history.select("snapshot_date", *cols, "recommended_price").collect()]
    got = report_changes(history).select("report_date", "previous_date", *cols, "change").collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute_force_changes(rows, len(cols))
