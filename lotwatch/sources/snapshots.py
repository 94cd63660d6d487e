"""Reading raw snapshot deliveries.

Snapshots arrive as rows tagged with ``snapshot_name`` = ``listings_DDMMYYYY``;
the date lives only in the name. Rows of names that are not a valid date
(a manual backup, an impossible day) are skipped and reported.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from lotwatch.functions.json_fields import is_malformed_object
from lotwatch.settings import (
    JSON_COLUMNS,
    SNAPSHOT_DATE_FORMAT,
    SNAPSHOT_NAME_PATTERN,
    SNAPSHOT_NAME_PREFIX,
)


def snapshot_date_of(name: Column | str) -> Column:
    """Date encoded in a snapshot name, NULL unless it is a valid calendar date."""
    n = F.col(name) if isinstance(name, str) else name
    digits = F.regexp_extract(n, SNAPSHOT_NAME_PATTERN, 1)
    return F.when(digits != "", F.try_to_date(digits, SNAPSHOT_DATE_FORMAT))


def snapshot_name_of(date: Column | str) -> Column:
    d = F.col(date) if isinstance(date, str) else date
    return F.concat(F.lit(SNAPSHOT_NAME_PREFIX), F.date_format(d, SNAPSHOT_DATE_FORMAT))


def snapshot_name_for(day: dt.date) -> str:
    return SNAPSHOT_NAME_PREFIX + day.strftime("%d%m%Y")


def with_snapshot_date(raw: DataFrame) -> DataFrame:
    return raw.withColumn("snapshot_date", snapshot_date_of("snapshot_name"))


def scan_snapshots(raw: DataFrame) -> DataFrame:
    """Every row of a dated snapshot, with ``snapshot_date`` first.

    Rows are kept exactly, NULL ids and prices included. The date test is a
    filter on ``snapshot_name`` only, so a store partitioned by snapshot name
    is pruned to the dated partitions.
    """
    dated = with_snapshot_date(raw).where(F.col("snapshot_date").isNotNull())
    return dated.select("snapshot_date", *raw.columns)


def skipped_snapshot_names(raw: DataFrame) -> DataFrame:
    """Names that are not dated snapshots, with how many rows each carries."""
    return (
        with_snapshot_date(raw)
        .where(F.col("snapshot_date").isNull())
        .groupBy("snapshot_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def snapshots_between(
    raw: DataFrame, after: dt.date | None = None, until: dt.date | None = None
) -> DataFrame:
    """Dated rows with ``after < snapshot_date <= until`` (either bound optional)."""
    df = scan_snapshots(raw)
    if after is not None:
        df = df.where(F.col("snapshot_date") > F.lit(after))
    if until is not None:
        df = df.where(F.col("snapshot_date") <= F.lit(until))
    return df


def observations(raw: DataFrame) -> DataFrame:
    """Dated rows with a listing id: what the lifecycle is built from."""
    return scan_snapshots(raw).where(F.col("id").isNotNull())


def pending_snapshots(
    calendar: DataFrame,
    processed_through: Column | dt.date | None,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Dated snapshots a resumed merge still has to apply, with ``ordinal`` 1.. by date.

    ``processed_through`` is the last date the stored state covers; with a
    ledger, the names it lists count as processed too.
    """
    pending = calendar.where(F.col("snapshot_date").isNotNull())
    if processed_through is not None:
        bound = processed_through if isinstance(processed_through, Column) else F.lit(processed_through)
        pending = pending.where(F.col("snapshot_date") > bound)
    if ledger is not None:
        pending = pending.join(ledger.select("snapshot_name"), "snapshot_name", "left_anti")
    # The calendar has one row per delivered day, so ranking it in one task is fine.
    ordinal = F.row_number().over(Window.orderBy("snapshot_date", "snapshot_name"))
    return pending.select(
        "snapshot_name", "snapshot_date", "arrived_at", ordinal.cast("int").alias("ordinal")
    )


QUARANTINE_REASONS = (
    "undated_snapshot",
    "missing_id",
    "missing_price",
    "repeated_id",
    "malformed_json",
)


def classify_snapshot_rows(raw: DataFrame) -> DataFrame:
    """Each raw row with ``reason``: the first validation rule it breaks, or NULL.

    Of rows sharing snapshot name and id, the first in source order is kept and
    the rest are ``repeated_id``. Source order is file path and row position,
    so the choice is stable across reruns.
    """
    json_cols = [c for c in JSON_COLUMNS if c in raw.columns]
    malformed = F.lit(False)
    for c in json_cols:
        malformed = malformed | F.coalesce(is_malformed_object(c), F.lit(False))
    src = raw.withColumn("_src_file", F.col("_metadata.file_path")).withColumn(
        "_src_row", F.col("_metadata.row_index")
    )
    dated = snapshot_date_of("snapshot_name")
    keyed = F.col("id").isNotNull() & dated.isNotNull()
    # The first row of a key is found by a partial min aggregate and joined back;
    # a key repeated on a third of all rows is then a skewed join partition that
    # adaptive execution splits, not one window partition. Only keyed rows take
    # part, so NULL ids never pile up under one key.
    pos = F.struct("_src_file", "_src_row")
    firsts = (
        src.where(keyed)
        .groupBy("snapshot_name", "id")
        .agg(F.min(pos).alias("_first"))
    )
    ranked = src.where(keyed).join(firsts, ["snapshot_name", "id"]).withColumn(
        "_rank", F.when(pos == F.col("_first"), F.lit(1)).otherwise(F.lit(2))
    )
    with_rank = ranked.drop("_first").unionByName(
        src.where(~F.coalesce(keyed, F.lit(False))).withColumn("_rank", F.lit(None).cast("int"))
    )
    reason = (
        F.when(dated.isNull(), F.lit("undated_snapshot"))
        .when(F.col("id").isNull(), F.lit("missing_id"))
        .when(F.col("price").isNull(), F.lit("missing_price"))
        .when(F.col("_rank") > 1, F.lit("repeated_id"))
        .when(malformed, F.lit("malformed_json"))
    )
    return with_rank.withColumn("reason", reason).drop("_src_file", "_src_row", "_rank")


def quarantine_counts(classified: DataFrame) -> DataFrame:
    return (
        classified.where(F.col("reason").isNotNull())
        .groupBy("snapshot_name", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
