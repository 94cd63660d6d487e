"""Values and tables that a plan needs several times are computed once."""

import datetime as dt

from lotwatch.functions.json_fields import json_text_field
from lotwatch.functions.titles import equipment
from lotwatch.operators.lifecycle import calendar_of, flow_events


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_json_and_titles_are_parsed_once(spark, tmp_path):
    spark.createDataFrame([('{"name": "Nafta"}', "Golf, navi")], "j string, name string").write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    assert plan_of(rows.select(json_text_field("j", "name").alias("fuel"))).count("concat([") == 1
    assert plan_of(rows.select(equipment("name").alias("equipment"))).count("[ ,]+") == 1


def test_flow_events_read_sightings_once(spark, tmp_path):
    days = [dt.date(2026, 9, d) for d in (1, 2, 3, 5)]
    seen = [(1, days[0], 2), (1, days[2], 1), (2, days[1], 1), (2, days[2], 1), (2, days[3], 1), (3, days[3], 3)]
    spark.createDataFrame(seen, "id long, snapshot_date date, n_rows long").write.parquet(f"{tmp_path}/seen")
    sightings = spark.read.parquet(f"{tmp_path}/seen")
    cal = calendar_of(spark.createDataFrame([(d,) for d in days], "snapshot_date date"))
    events = flow_events(sightings, cal)
    assert plan_of(events).count("parquet") == 1
    got = {r.snapshot_date: (r.added, r.sold, r.reactivated) for r in events.collect()}
    assert got == {days[0]: (2, 0, 0), days[1]: (1, 1, 0), days[2]: (0, 0, 1), days[3]: (3, 1, 0)}
