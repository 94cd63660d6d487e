"""The segment report on a hand-worked pair of segments, and metric boundaries.

Run date 2024-06-01, so as_of is 05-31 and the 30-day cohort starts 05-02.
Segment A: year 2020, mileage 60,000. Segment B: NULL fuel and NULL mileage.
The listings are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotwatch.operators import prepare as pp
from lotwatch.operators import segments as sg

D = dt.date
RUN = D(2024, 6, 1)
SCHEMA = (
    "id bigint, internal_id bigint, price double, mileage double, manufacturer string, model string, "
    "manuf_date string, fuel string, gearbox string, locality string, date_added date, date_sold date"
)


def listing(i, seg, price, added, sold):
    fuel, mileage = ("Nafta", 60000.0) if seg == "A" else (None, None)
    return (i, i, float(price), mileage, "Make", "M1", "2020-05-01", fuel, "Manuální", "R", added, sold)


ROWS = [
    listing(1, "A", 100000, D(2024, 4, 1), D(2024, 4, 11)),
    listing(2, "A", 110000, D(2024, 4, 1), D(2024, 4, 21)),
    listing(3, "A", 120000, D(2024, 5, 1), D(2024, 5, 31)),
    listing(4, "A", 130000, D(2024, 5, 2), D(2024, 5, 12)),
    listing(5, "A", 200000, D(2024, 5, 10), D(2024, 5, 15)),
    listing(6, "A", 250000, D(2024, 4, 1), D(2024, 5, 21)),
    listing(7, "A", 400000, D(2024, 5, 22), D(2024, 6, 1)),
    listing(8, "A", 150000, D(2024, 6, 1), None),
    listing(9, "A", 29999, D(2024, 4, 1), None),
    listing(10, "B", 50005, D(2024, 4, 1), None),
]
HISTORY = [
    (1, 100000.0, 95000.0, D(2024, 4, 5)),
    (1, 95000.0, 90000.0, D(2024, 4, 8)),
    (6, 250000.0, 255000.0, D(2024, 4, 10)),
    (7, 400000.0, 390000.0, D(2024, 5, 25)),
]


@pytest.fixture()
def prepared(spark):
    return pp.prepared_rows(spark.createDataFrame(ROWS, SCHEMA), RUN)


@pytest.fixture()
def drops(spark, prepared):
    hist = spark.createDataFrame(HISTORY, "id bigint, old_price double, new_price double, change_date date")
    return sg.listing_price_drop(hist, prepared.where(F.col("date_sold_valid").isNotNull()))


def report_rows(prepared, drops):
    rows = sg.segment_report(prepared, drops, RUN).collect()
    return {("A" if r["fuel"] else "B"): r for r in rows}


def test_report_values(prepared, drops):
    got = report_rows(prepared, drops)
    a, b = got["A"], got["B"]
    assert (a["min_price"], round(a["avg_price"], 3), a["max_price"], a["total_count"]) == (100000, 187142.857, 400000, 7)
    assert (a["cat1_limit"], a["cat2_limit"]) == (200000, 300000)
    assert (a["sold_in_cat1"], a["sold_in_cat2"], a["sold_in_cat3"]) == (5, 1, 0)
    assert (a["percent_sold_in_cat1"], a["percent_sold_in_cat2"], a["percent_sold_in_cat3"]) == (83.33, 16.67, 0.0)
    assert (round(a["avg_days_on_market"], 3), a["avg_days_on_sale_now"]) == (20.833, 10.0)
    assert a["recommended_price"] == 105800.0
    assert (a["total_count_30d"], a["sold_30d"], a["active_30d"], round(a["sell_ratio_30d"], 3)) == (3, 2, 1, 0.667)
    assert (a["avg_price_drop_abs"], a["avg_price_drop_pct"], a["avg_price_changes"]) == (2500.0, 4.0, 1.5)
    assert a["max_buy_price"] == 135000.0
    assert (a["total_in_cat1"], a["sold_in_cat1_detail"], a["avg_days_in_cat1"]) == (5, 5, 15.0)
    assert (a["risk_percent"], a["risk_score"], a["low_risk_flag"], a["risk_level"]) == (16.67, 16.67, True, "low")
    assert (b["min_price"], b["cat1_limit"], b["cat2_limit"], b["total_count"]) == (50005, 50005, 50005, 1)
    assert (b["avg_days_on_market"], b["avg_days_on_sale_now"], b["recommended_price"]) == (None, 61.0, 0.0)
    assert (b["total_count_30d"], b["sold_30d"], b["active_30d"], b["sell_ratio_30d"]) == (0, 0, 0, None)
    assert (b["avg_price_drop_abs"], b["max_buy_price"]) == (None, 45004.0)
    assert (b["total_in_cat1"], b["sold_in_cat1_detail"], b["avg_days_in_cat1"]) == (1, 0, 0.0)
    assert (b["risk_percent"], b["risk_score"], b["risk_level"]) == (100.0, 100.0, "high")
    assert all(r["snapshot_date"] == D(2024, 5, 31) for r in got.values())


def test_fused_report_equals_separate_metrics(prepared, drops):
    fused = sg.segment_metrics(prepared, drops, RUN)
    merged = sg.merged_metric_tables(prepared, drops, RUN)
    cols = [c for c in fused.columns if c in merged.columns]
    norm = lambda df: sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect()), key=repr)
    assert norm(sg.fill_metric_defaults(fused)) == norm(sg.fill_metric_defaults(merged))


def test_tier_sales_sum_to_total_sold(prepared):
    tiered = sg.assign_price_tier(prepared)
    sales = sg.tier_sales(tiered).collect()
    total = {tuple(r[c] for c in sg.SEG): r["total_sold"] for r in sg.segment_total_sold(prepared).collect()}
    for r in sales:
        assert r["sold_in_cat1"] + r["sold_in_cat2"] + r["sold_in_cat3"] == total[tuple(r[c] for c in sg.SEG)]


@pytest.mark.parametrize(
    "s1,s2,m1,m2,expected",
    [(4, 4, 100.0, 100.0, None), (5, 5, 200000.0, 100.0, 167000.0), (0, 5, None, 200000.0, 167000.0)],
)
def test_recommendation_rules(spark, s1, s2, m1, m2, expected):
    df = spark.createDataFrame([(s1, s2, m1, m2)], "s1 long, s2 long, m1 double, m2 double")
    got = df.select(sg.recommended_price_expr(F.col("s1"), F.col("s2"), F.col("m1"), F.col("m2"))).first()[0]
    assert got == expected


@pytest.mark.parametrize("s,expected_base", [((2, 2, 2), "t1"), ((1, 2, 2), "t2"), ((0, 0, 1), "t3"), ((0, 0, 0), "min")])
def test_max_buy_rules(spark, s, expected_base):
    mn, mx, c1, c2 = 100.0, 400.0, 200, 300
    base = {"t1": (mn + c1) / 2, "t2": (c1 + c2) / 2, "t3": (c2 + mx) / 2, "min": mn}[expected_base]
    df = spark.createDataFrame([s], "a long, b long, c long")
    got = df.select(
        sg.max_buy_price_expr(F.col("a"), F.col("b"), F.col("c"), F.lit(mn), F.lit(mx), F.lit(c1), F.lit(c2))
    ).first()[0]
    assert got == round(base * 0.9)


@pytest.mark.parametrize("d,score,level", [(29, 20.0, "low"), (30, 20.0, "high"), (60, 30.0, "high"), (61, 50.0, "high")])
def test_risk_rules(spark, d, score, level):
    df = spark.createDataFrame([(80.0, float(d))], "p double, d double")
    r = df.select(*sg.risk_columns(F.col("p"), F.col("d"))).first()
    assert (r["risk_score"], r["risk_level"]) == (score, level)


def test_quantile_fallback(spark):
    rows = [(i, p, "S", 2020) for i, p in enumerate([10.0, 20.0, 40.0, 80.0])]
    prepared = spark.createDataFrame(rows, "id long, price double, manufacturer string, model_year int").select(
        "id", "price", "manufacturer", F.lit(None).cast("string").alias("model"), "model_year",
        F.lit(None).cast("string").alias("fuel"), F.lit(None).cast("string").alias("gearbox"),
        F.lit("unknown").alias("mileage_band"),
    )
    none = sg.segment_price_stats(prepared.where(F.lit(False)))
    got = sorted((r["id"], round(r["cat1_limit"], 6), round(r["cat2_limit"], 6), r["fell_back"], r["price_tier"])
                 for r in sg.tier_quantile_fallback(prepared, none).collect())
    assert got == [(0, 19.9, 39.6, True, 1), (1, 19.9, 39.6, True, 2), (2, 19.9, 39.6, True, 3), (3, 19.9, 39.6, True, 3)]


def test_prepare_boundaries(spark):
    rows = [
        (1, 1, 30000.0, -1.0, "2015-01-01", D(2024, 1, 1), None),
        (2, 2, 5000000.0, 9999.0, "2024-12-31", D(2024, 1, 1), None),
        (3, 3, 29999.0, 10000.0, "2020", D(2024, 1, 1), None),
        (4, 4, 5000001.0, 300000.0, "2020-01", D(2024, 1, 1), None),
        (5, 5, 50000.0, 300000.0, "2014-12-01", D(2024, 1, 1), None),
        (6, 6, 50000.0, None, "2025-01-01", D(2024, 1, 1), None),
        (7, 7, 50000.0, 10000.0, "2020-01-01T10:00:00", D(2024, 1, 1), None),
        (7, 8, 50000.0, 10000.0, "2020-01-01", D(2024, 1, 5), None),
    ]
    df = spark.createDataFrame(rows, "id long, internal_id long, price double, mileage double, manuf_date string, date_added date, date_sold date")
    out = {r["id"]: (r["internal_id"], r["mileage_band"]) for r in pp.prepared_rows(df, D(2024, 2, 1)).collect()}
    assert out == {1: (1, "to_10k"), 2: (2, "to_10k"), 7: (8, "10k_50k")}


def test_region_price_index(spark):
    # Two regions share segment A; segment B has a NULL fuel and one row with no region.
    cols = "locality string, price double, manufacturer string, model string, model_year int, " \
           "fuel string, gearbox string, mileage_band string"
    a = ("Make", "M1", 2020, "Nafta", "Manuální", "50k_100k")
    b = ("Make", "M2", 2019, None, "Automat", "unknown")
    rows = [("R1", 100.0, *a), ("R1", 200.0, *a), ("R2", 300.0, *a), ("R2", 50.0, *b), (None, 150.0, *b)]
    got = {(r["locality"], r["model"]): (r["listings"], r["regional_mean_price"], r["national_mean_price"],
                                         round(r["price_index"], 6))
           for r in sg.region_price_index(spark.createDataFrame(rows, cols)).collect()}
    assert got == {
        ("R1", "M1"): (2, 150.0, 200.0, 75.0),
        ("R2", "M1"): (1, 300.0, 200.0, 150.0),
        ("R2", "M2"): (1, 50.0, 100.0, 50.0),
        (None, "M2"): (1, 150.0, 100.0, 150.0),
    }
