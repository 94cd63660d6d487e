"""Quality checks fire on injected faults; versioned tables hide unfinished writes;
a report that fails validation is never published; plans stay JVM-side."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotwatch.operators import quality as qc
from lotwatch.operators.lifecycle import lifecycle_spans
from lotwatch.plans import queries
from lotwatch.plans.daily_run import publish_report
from lotwatch.plans.inputs import Inputs
from lotwatch.sources.storage import VersionedTable, append_rows, new_run_folder

D = dt.date
STATE = (
    "internal_id bigint, id bigint, price string, manufacturer_data string, model_data string, "
    "date_added date, date_sold date"
)


def test_state_faults_are_reported(spark):
    # Made-up state rows, each carrying one fault.
    rows = [
        (1, 10, "100000", '{"name": "A"}', '{"name": "M"}', D(2024, 1, 1), None),
        (2, 10, "120000.0", '{"name": "A"}', '{"name": "M"}', D(2024, 1, 2), None),
        (3, None, None, "{broken", None, None, None),
        (4, 11, "-1", '{"name": "A"}', '{"name": "M"}', D(2024, 3, 1), D(2024, 2, 1)),
        (5, 12, "50000001", '{"name": "A"}', '{"name": "M"}', D(2024, 1, 3), None),
        (6, 13, "abc", '{"name": "A"}', '{"name": "M"}', D(2024, 1, 3), None),
    ]
    state = spark.createDataFrame(rows, STATE)
    req = {r["field"]: r["violations"] for r in qc.check_required_fields(state).collect()}
    assert req == {"id": 1, "price": 1, "date_added": 1, "manufacturer": 1, "model": 1}
    dates = {r["check"]: r["violations"] for r in qc.check_lifecycle_dates(state, D(2024, 2, 15)).collect()}
    assert dates == {"added_after_run_date": 1, "sold_before_added": 1}
    assert [(r["id"], r["rows"]) for r in qc.check_duplicate_ids(state).collect()] == [(10, 2)]
    price = qc.check_price_range(state).first()
    assert (price["min_price"], price["max_price"], price["unparseable"], price["severity"]) == (-1.0, 50000001.0, 1, "error")
    recent = qc.recent_activity(state, D(2024, 1, 5)).collect()
    assert [(r["date_added"], r["added"]) for r in recent] == [
        (D(2024, 3, 1), 1), (D(2024, 1, 3), 2), (D(2024, 1, 2), 1), (D(2024, 1, 1), 1)
    ]
    none = qc.recent_activity(state, D(2025, 1, 1)).collect()
    assert [(r["date_added"], r["added"], r["severity"]) for r in none] == [(None, 0, "warning")]


def test_price_event_faults(spark):
    log = spark.createDataFrame(
        [(1, -5.0, 10.0), (2, 100.0, 100.0), (3, 1000.0, 1999.0), (4, 1000.0, 3000.0), (4, 1000.0, 3000.0)],
        "id long, old_price double, new_price double",
    )
    got = {r["check"]: r["violations"] for r in qc.check_price_events(log).collect()}
    assert got == {"negative_price": 1, "unchanged_price": 1, "below_threshold": 2}


def test_verdicts(spark):
    rows = spark.createDataFrame(
        [("a", "x", "error", 0), ("a", "y", "warning", 2), ("b", "x", "error", 1), ("c", "x", "ok", 5), ("d", "z", "warning", None)],
        qc.CHECK_SCHEMA,
    )
    got = {r["table_name"]: (r["errors"], r["warnings"], r["verdict"]) for r in qc.quality_verdict(rows).collect()}
    assert got == {"a": (0, 1, "passed_with_warnings"), "b": (1, 0, "failed"), "c": (0, 0, "passed"), "d": (0, 1, "passed_with_warnings")}


def test_versioned_table_hides_staged_versions(spark):
    table = VersionedTable(spark, new_run_folder(spark, "test_versions"))
    assert table.read() is None
    table.commit({"data": spark.range(3)})
    staged = table.stage({"data": spark.range(10)})
    assert table.read().count() == 3
    table.promote(staged)
    assert table.read().count() == 10
    assert table.commit({"data": spark.range(1)}) == staged + 1


def test_invalid_report_is_not_published(spark):
    schema = "manufacturer string, recommended_price double, risk_score double"
    table = VersionedTable(spark, new_run_folder(spark, "test_publish"))
    ok, current = publish_report(table, spark.createDataFrame([("A", 10.0, 50.0)], schema))
    assert ok and current.count() == 1
    ok, current = publish_report(table, spark.createDataFrame([("A", -1.0, 50.0), ("B", 1.0, 101.0)], schema))
    assert not ok and [tuple(r) for r in current.collect()] == [("A", 10.0, 50.0)]
    checks = {r["check"]: (r["violations"], r["passed"]) for r in qc.validate_report(
        spark.createDataFrame([("A", -1.0, 101.0)], schema)).collect()}
    assert checks == {"negative_recommended_price": (1, False), "risk_score_out_of_range": (1, False)}


def test_append_creates_table_and_skips_empty_input(spark):
    path = new_run_folder(spark, "test_append") + "/events"
    assert not append_rows(spark.range(0).withColumn("d", F.current_date()), path, ["d"])
    assert append_rows(spark.range(2).withColumn("d", F.current_date()), path, ["d"])
    assert spark.read.parquet(path).count() == 2


def formatted_plan(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def unpublished_report(spark, data_dir):
    """The plan of the report itself; the published one is only a table to read."""
    return queries.segment_report_frame(Inputs(spark, data_dir))


def test_snapshot_scan_reads_few_columns_and_filters_early(spark, sf001):
    plan = formatted_plan(lifecycle_spans(Inputs(spark, sf001).obs))
    assert "PushedFilters: [IsNotNull(id)" in plan and "equipment" not in plan and "user_data" not in plan
