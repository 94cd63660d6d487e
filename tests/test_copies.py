"""Hot groups of exact copies: numbered, cleaned and quarantined like any other rows.

The rows are made up for the tests. Each case holds one row repeated many
times next to ordinary rows, NULL payloads and ids in several key buckets,
and is checked against a brute-force answer computed in Python.
"""

import datetime as dt
from collections import Counter

from lotwatch.operators import lifecycle as lc
from lotwatch.operators import prices as pr
from lotwatch.sources.snapshots import classify_snapshot_rows

D = dt.date


def test_surrogate_keys_equal_global_row_number_with_hot_copies(spark):
    hot = (70000, "hot car", 150000, D(2024, 3, 1))
    rows = [hot] * 500 + [
        (1, "a", 100, D(2024, 3, 1)),
        (1, None, 100, D(2024, 3, 1)),
        (1, "a", None, D(2024, 3, 1)),
        (1, "a", 100, D(2024, 3, 1)),
        (70000, "another", 1, D(2024, 3, 1)),
        (200000, "z", 5, D(2024, 2, 28)),
        (3, None, None, D(2024, 3, 2)),
        (3, None, None, D(2024, 3, 2)),
    ]
    df = spark.createDataFrame(rows, "id bigint, name string, price bigint, date_added date")
    got = Counter(
        (r["internal_id"], r["id"], r["name"], r["price"], r["date_added"])
        for r in lc.assign_surrogate_keys(df, 10).collect()
    )

    def order(r):
        lid, name, price, day = r
        return (day, lid, name is None, name or "", price is None, price or 0)

    expected = Counter((10 + i, *r) for i, r in enumerate(sorted(rows, key=order), start=1))
    assert got == expected


def test_price_log_cleanup_splits_copies(spark):
    d = D(2024, 3, 1)
    kept = (1, 100000, 90000, d)
    losing = (1, 100000, 95000, d)
    rows = [kept] * 3 + [losing] * 2 + [
        (2, 50000, 50000, d),
        (2, 50000, 50000, d),
        (3, -5, 1000, d),
        (4, 10000, 10500, d),
        (5, None, 1000, d),
        (6, 20000, 30000, d),
    ]
    log = spark.createDataFrame(rows, "id bigint, old_price bigint, new_price bigint, change_date date").selectExpr(
        "id", "CAST(old_price AS DECIMAL(18,2)) AS old_price", "CAST(new_price AS DECIMAL(18,2)) AS new_price", "change_date"
    )
    clean, quarantined = pr.price_log_cleanup(log)
    assert sorted((r["id"], int(r["old_price"]), int(r["new_price"])) for r in clean.collect()) == [
        (1, 100000, 90000),
        (6, 20000, 30000),
    ]
    got = Counter((r["id"], r["reason"]) for r in quarantined.collect())
    assert got == Counter(
        {
            (1, "repeated_row"): 3,
            (1, "conflicting_change"): 1,
            (2, "unchanged_price"): 2,
            (3, "negative_price"): 1,
            (4, "below_threshold"): 1,
            (5, "missing_price"): 1,
        }
    )
    assert quarantined.count() + clean.count() == len(rows)


def test_quarantine_keeps_first_row_of_a_repeated_id(spark, tmp_path):
    name = "listings_01032024"
    rows = [(name, 7, 1000, f"copy {i}") for i in range(200)] + [
        (name, 8, None, "no price"),
        (name, None, 10, "no id"),
        (name, None, 10, "no id"),
        ("listings_backup", 7, 1000, "undated"),
        ("listings_02032024", 7, 1000, "next day"),
    ]
    path = str(tmp_path / "raw")
    spark.createDataFrame(rows, "snapshot_name string, id bigint, price bigint, name string").coalesce(1).write.parquet(
        path
    )
    classified = classify_snapshot_rows(spark.read.parquet(path))
    got = Counter((r["name"], r["reason"]) for r in classified.collect())
    expected = Counter({("copy 0", None): 1, ("no price", "missing_price"): 1, ("no id", "missing_id"): 2})
    expected.update({(f"copy {i}", "repeated_id"): 1 for i in range(1, 200)})
    expected.update({("undated", "undated_snapshot"): 1, ("next day", None): 1})
    assert got == expected


def test_surrogate_keys_split_hot_ids_and_chunked_copies(spark, monkeypatch):
    monkeypatch.setattr(lc, "COPY_CHUNK_ROWS", 7)
    day = D(2024, 3, 1)
    # One id with many distinct rows, one row with 40 copies (six chunks), and other ids around them.
    rows = [(5, f"variant {i:03d}", i, day) for i in range(300)]
    rows += [(5, "copied", 1, day)] * 40 + [(4, None, None, day), (6, "z", 2, day), (5, None, 7, D(2024, 2, 1))]
    df = spark.createDataFrame(rows, "id bigint, name string, price bigint, date_added date")
    got = Counter(
        (r["internal_id"], r["id"], r["name"], r["price"], r["date_added"])
        for r in lc.assign_surrogate_keys(df.repartition(8)).collect()
    )

    def order(r):
        lid, name, price, d = r
        return (d, lid, name is None, name or "", price is None, price or 0)

    expected = Counter((i, *r) for i, r in enumerate(sorted(rows, key=order), start=1))
    assert got == expected
