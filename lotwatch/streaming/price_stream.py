"""Price-change events maintained from snapshots that arrive as a stream.

A snapshot may arrive as several files, in one micro-batch or more. A batch
lowers each listing's stored price of its dates to the lowest seen so far and
adds the dates to a calendar. The events dated ``x``
depend only on the prices of ``x`` and of the calendar date before it, so a
batch recomputes just its own dates and the calendar date after each of them
(whose previous day may have changed when a snapshot arrives late), and
overwrites those event partitions. Replaying a batch rewrites the same
partitions, so a restart neither loses nor repeats events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lotwatch.operators import lifecycle as lc
from lotwatch.operators import prices as pr
from lotwatch.settings import DEFAULT_SETTINGS, MarketSettings
from lotwatch.sources.snapshots import observations
from lotwatch.sources.storage import path_exists, work_root


class StreamingPriceEvents:
    def __init__(self, spark: SparkSession, root: str, settings: MarketSettings = DEFAULT_SETTINGS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.settings = settings
        self.daily_path = f"{self.root}/daily_prices"
        self.calendar_path = f"{self.root}/calendar"
        self.events_path = f"{self.root}/events"

    def _write_partition(self, df: DataFrame, path: str, column: str, value) -> None:
        df.where(F.col(column) == F.lit(value)).drop(column).write.mode("overwrite").parquet(
            f"{path}/{column}={value.isoformat()}"
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            obs = observations(batch)
            # The batch's own dates: a handful of snapshots, read to the driver.
            dates = [r[0] for r in obs.select("snapshot_date").distinct().collect()]
            if not dates:
                return
            daily = pr.daily_prices(obs)
            if path_exists(self.spark, self.daily_path):
                # Parts of these snapshots that came before; fixed, as their files are overwritten next.
                before = self.spark.read.parquet(self.daily_path).where(F.col("snapshot_date").isin(dates))
                daily = daily.unionByName(before).groupBy("id", "snapshot_date").agg(F.min("price").alias("price"))
                work_root(self.spark)
                daily = daily.checkpoint()
            marks = obs.select("snapshot_date").distinct().withColumn("seen", F.lit(True))
            # Each batch date's partitions are replaced as a whole, in one write each.
            for df, path in ((daily, self.daily_path), (marks, self.calendar_path)):
                df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                    "snapshot_date"
                ).parquet(path)
            cal = lc.calendar_of(self.spark.read.parquet(self.calendar_path)).collect()
            following = {r["snapshot_date"]: r["next_date"] for r in cal}
            affected = set(dates) | {following[d] for d in dates if following.get(d) is not None}
            stored = self.spark.read.parquet(self.daily_path)
            pairs = [(r["snapshot_date"], r["prev_date"]) for r in cal if r["snapshot_date"] in affected]
            prev_of = self.spark.createDataFrame(pairs, "snapshot_date date, prev_date date")
            # Only the stored days this batch compares are read (partition filters),
            # so a batch costs the same on the first day of the stream and the last.
            needed_prev = sorted({p for _, p in pairs if p is not None})
            cur = (
                stored.where(F.col("snapshot_date").isin(sorted(affected)))
                .join(F.broadcast(prev_of), "snapshot_date")
                .where(F.col("prev_date").isNotNull())
            )
            prev = stored.where(F.col("snapshot_date").isin(needed_prev)).select(
                "id", F.col("snapshot_date").alias("prev_date"), F.col("price").alias("old_price")
            )
            j = cur.join(prev, ["id", "prev_date"]).where(
                (F.col("price") != F.col("old_price"))
                & (F.abs(F.col("price") - F.col("old_price")) >= self.settings.min_price_change)
            )
            events = pr._as_event(
                j.select("id", "old_price", F.col("price").alias("new_price"), F.col("snapshot_date").alias("change_date"))
            ).persist()
            for x in sorted(affected):
                self._write_partition(events, self.events_path, "change_date", x)
            events.unpersist()
        finally:
            batch.unpersist()

    def events(self) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("id", T.LongType()),
                T.StructField("old_price", pr.PRICE),
                T.StructField("new_price", pr.PRICE),
                T.StructField("change_date", T.DateType()),
            ]
        )
        if not path_exists(self.spark, self.events_path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.events_path).select(*pr.HISTORY_COLUMNS)


def start_price_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    checkpoint_dir: str,
    root: str,
    settings: MarketSettings = DEFAULT_SETTINGS,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> tuple[StreamingQuery, StreamingPriceEvents]:
    tracker = StreamingPriceEvents(spark, root, settings)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(tracker.apply_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), tracker
