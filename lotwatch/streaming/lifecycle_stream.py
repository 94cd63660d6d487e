"""Listing lifecycle maintained from snapshots that arrive as a stream.

A snapshot may arrive as several files, in one micro-batch or more; the
lifecycle is right once all of them are in. Each batch updates two tables, the
first and last sighting of every listing and its first day's rows, which are
independent of arrival order; a late snapshot is therefore placed by its date.
The sale date is derived from the calendar of all dates seen when the
lifecycle is read, so the result equals a batch backfill.

Progress is exactly-once: every batch commits a new state version that records
its batch id, and a batch replayed after a restart is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lotwatch.operators import lifecycle as lc
from lotwatch.operators.prefilter import bits_for, may_match
from lotwatch.sources.snapshots import observations
from lotwatch.sources.storage import VersionedTable, materialize


class StreamingLifecycle:
    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.table = VersionedTable(spark, state_root)

    def last_batch(self) -> int | None:
        progress = self.table.read("progress")
        return None if progress is None else progress.first()["batch_id"]

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        last = self.last_batch()
        if last is not None and batch_id <= last:
            return
        batch = batch.persist()
        try:
            obs = observations(batch)
            if obs.isEmpty():
                # Only undated snapshots or rows without id: nothing to apply, also on a replay.
                return
            spans = obs.groupBy("id").agg(F.min("snapshot_date").alias("date_added"), F.max("snapshot_date").alias("last_date"))
            spans = materialize(spans, "batch_spans")
            old, seen = self.table.read("rows"), self.table.read("seen")
            if old is None:
                taken, rows = spans.select("id", "date_added"), None
            else:
                known = spans.join(seen.select("id", F.col("date_added").alias("_known")), "id", "left")
                taken = materialize(known.where("_known is null or date_added <= _known").select("id", "date_added"), "taken_days")
                # Only a late snapshot replaces stored rows; all others are copied as they are read.
                earlier = materialize(known.where("date_added < _known").select("id"), "earlier_days")
                bits = bits_for(earlier.count())
                rows = may_match(old, earlier, "id", bits, matching=False).unionByName(
                    may_match(old, earlier, "id", bits).join(earlier, "id", "left_anti")
                )
                seen_before = seen.select("id", "date_added", "last_date")
                spans = spans.unionByName(seen_before).groupBy("id").agg(F.min("date_added").alias("date_added"), F.max("last_date").alias("last_date"))
            new = lc.first_day_rows(obs, taken).drop("snapshot_date", "snapshot_name", "scraped_at", "date_added")
            rows = new if rows is None else rows.unionByName(new, allowMissingColumns=True)
            self._commit(rows, spans, self.table.read("calendar"), batch_id, obs)
        finally:
            batch.unpersist()

    def _commit(self, rows: DataFrame, seen: DataFrame, calendar: DataFrame | None, batch_id: int, obs: DataFrame) -> None:
        dates = obs.select("snapshot_date").distinct()
        cal = dates if calendar is None else calendar.unionByName(dates).distinct()
        progress = self.spark.createDataFrame([(batch_id,)], "batch_id bigint")
        self.table.commit({"calendar": cal, "progress": progress, "seen": seen, "rows": rows})

    def lifecycle(self) -> DataFrame | None:
        """The lifecycle as a backfill over every snapshot seen so far."""
        rows = self.table.read("rows")
        if rows is None:
            return None
        cal = lc.calendar_of(self.table.read("calendar")).select(
            F.col("snapshot_date").alias("last_date"), F.col("next_date").alias("date_sold")
        )
        sales = self.table.read("seen").join(F.broadcast(cal), "last_date", "left").select("id", "date_added", "date_sold")
        keyed = lc.assign_surrogate_keys(rows.join(sales, "id").select(*rows.columns, "date_added", "date_sold"))
        payload = rows.columns
        return keyed.select("internal_id", *payload, "date_added", "date_sold")


def start_lifecycle_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    checkpoint_dir: str,
    state_root: str,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> tuple[StreamingQuery, StreamingLifecycle]:
    """Run the stream over the landing folder, one snapshot file per batch."""
    tracker = StreamingLifecycle(spark, state_root)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(tracker.apply_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), tracker
