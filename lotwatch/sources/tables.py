"""Loading the input tables of a data folder, one Parquet dataset per table."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("lotwatch")

SNAPSHOTS = "listing_snapshots"
CALENDAR = "snapshot_calendar"
STATE = "listing_state"
PRICE_LOG = "price_log"
PREMISES = "premises"
SCHEDULE = "delivery_schedule"
VINS = "listing_vins"

#: What Spark raises when files of a table are missing or damaged.
READ_FAILURES = (PySparkException, Py4JJavaError)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def try_read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The table, or None when it is absent or cannot be opened."""
    try:
        return read_table(spark, data_dir, name)
    except READ_FAILURES as failure:
        log.error("cannot read table %s: %s", name, failure)
        return None


def count_rows(table: DataFrame | None) -> int | None:
    """Number of rows, or None when the table is absent or one of its files is damaged."""
    try:
        return None if table is None else table.count()
    except READ_FAILURES as failure:
        log.error("cannot count rows: %s", failure)
        return None
