"""Listing lifecycle: when each listing appeared, disappeared and came back.

A listing is *sold* when it is missing from a complete snapshot after being
online; absence is the only signal. Folding snapshots one by one is the same
as a per-listing summary over all of them, so no job here loops over days:

* ``date_added`` is the first date an id is seen, and its attributes (price
  included) come from that date's rows;
* ``date_sold`` is the calendar date after the last sighting, NULL when the id
  is in the newest snapshot.

Per-day events (added, sold, reactivated) come from each id's ordered sighting
dates. Every per-id step works on distinct ``(id, date)`` presence rows, so an
id's work is bounded by the number of days, however often a row repeats.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from lotwatch.functions.coerce import bool_text
from lotwatch.operators.prefilter import bits_for, may_match
from lotwatch.settings import PAYLOAD_COLUMNS
from lotwatch.sources.storage import materialize

# Copies of one row per chunk when surrogate keys are assigned: a row repeated
# more often is cut into chunks that range partitioning can place apart.
COPY_CHUNK_ROWS = 1 << 20


def daily_summary(obs: DataFrame) -> DataFrame:
    """One row per ``(id, snapshot_date)``: its row count and lowest non-NULL price.

    The lifecycle, the flow counts and the price history all start from this
    one aggregation, so a plan that needs several of them shuffles it once.
    """
    return obs.groupBy("id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("price").alias("price")
    )


def presence(obs: DataFrame) -> DataFrame:
    """Distinct ``(id, snapshot_date)`` sightings with their row counts."""
    return daily_summary(obs).select("id", "snapshot_date", "n_rows")


def calendar_of(dates: DataFrame) -> DataFrame:
    """Sorted distinct dates with their previous and next date.

    The result has one row per snapshot day (a few hundred a year), so the
    unpartitioned window runs over a proven-small table.
    """
    d = dates.select("snapshot_date").where(F.col("snapshot_date").isNotNull()).distinct()
    w = Window.orderBy("snapshot_date")
    return d.select(
        "snapshot_date",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lead("snapshot_date").over(w).alias("next_date"),
        F.row_number().over(w).alias("day_index"),
    )


def _next_date(cal: DataFrame, date_col: str, out: str) -> tuple[DataFrame, Column]:
    nxt = cal.select(F.col("snapshot_date").alias("_cal_date"), F.col("next_date").alias(out))
    return F.broadcast(nxt), F.col(date_col) == F.col("_cal_date")


def payload_order(df: DataFrame) -> list[Column]:
    """A total order of rows of one listing: its payload columns, NULLs last."""
    cols = [c for c in PAYLOAD_COLUMNS if c in df.columns]
    return [F.col(c).asc_nulls_last() for c in cols]


def assign_surrogate_keys(
    df: DataFrame,
    start: Column | int = 0,
    name: str = "internal_id",
    date_col: str = "date_added",
) -> DataFrame:
    """Dense keys ``start + 1 ..`` in the order of (date, id, payload).

    Equals ``row_number() OVER (ORDER BY date, id, payload)`` without a
    single-task sort, and without any group, however hot, in one task:

    * exact copies are collapsed into one row with a count by a partial
      aggregate, and a very large copy count is cut into chunks;
    * the rows are range partitioned on the full order (Spark samples the
      boundaries, so one listing with many rows spans several partitions) and
      sorted within each partition;
    * chunks are expanded back to rows inside their partition, where
      ``monotonically_increasing_id`` gives each row its position;
    * each partition is shifted by the running size of the partitions before
      it, from a table with one row per partition.

    The positioned rows are written to the shared folder: the partition
    sizes and the keys then read one fixed copy, and the input plan runs once.
    """
    start_col = start if isinstance(start, Column) else F.lit(start).cast("long")
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(date_col).asc_nulls_last(), F.col("id").asc_nulls_last(), *payload_order(df), F.col("_chunk")]
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    last_chunk = F.floor((F.col("_copies") - 1) / COPY_CHUNK_ROWS).cast("long")
    chunks = distinct.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    chunk_rows = F.least(F.lit(COPY_CHUNK_ROWS).cast("long"), F.col("_copies") - F.col("_chunk") * COPY_CHUNK_ROWS)
    ranged = chunks.withColumn("_chunk_rows", chunk_rows).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    rows = ranged.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_chunk_rows"))))
    positioned = rows.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    # The partition sizes and the keys both read these positions; a written
    # copy computes them once and fixes them, even if executors are lost.
    positioned = materialize(positioned, "positioned_rows")
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_part_rows"))
    # One row per range partition: bounded by the partition count, so broadcast.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_part_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_part_offset"),
    )
    keyed = positioned.join(F.broadcast(offsets), "_part")
    key = (start_col + F.col("_part_offset") + F.col("_pos") + 1).cast("long")
    return keyed.withColumn(name, key).drop(
        "_copies", "_chunk", "_chunk_rows", "_copy", "_part", "_pos", "_part_offset"
    )


def lifecycle_spans(obs: DataFrame) -> DataFrame:
    """Per id: first and last sighting date, and its sale date from the calendar."""
    spans = obs.groupBy("id").agg(
        F.min("snapshot_date").alias("date_added"), F.max("snapshot_date").alias("last_seen")
    )
    nxt, cond = _next_date(calendar_of(obs), "last_seen", "date_sold")
    return spans.join(nxt, cond, "left").drop("_cal_date")


def likely_first_rows(obs: DataFrame, spans: DataFrame) -> DataFrame:
    """The rows of each id's ``date_added`` in ``spans``, and few others.

    A listing stays online for weeks, so nearly all rows are left out here,
    where they are read, and only first-day rows carry their texts to a join.
    """
    days = spans.select(F.xxhash64("id", "date_added").alias("_day"))
    seen = obs.withColumn("_day", F.xxhash64("id", "snapshot_date"))
    return may_match(seen, days, "_day", bits_for(spans.count())).drop("_day")


def first_day_rows(obs: DataFrame, spans: DataFrame) -> DataFrame:
    """All rows of each id's ``date_added``, with the other columns of ``spans``."""
    first = spans.withColumnRenamed("id", "_id")
    same_day = (F.col("id") == F.col("_id")) & (F.col("snapshot_date") == F.col("date_added"))
    return likely_first_rows(obs, spans).join(first, same_day).drop("_id")


def lifecycle_backfill(obs: DataFrame, start_key: Column | int = 0) -> DataFrame:
    """Fold all dated observations into one lifecycle row per first-day row.

    ``obs`` are dated rows with a non-NULL id (:func:`observations`). Repeated
    rows of the first day are all kept, each with its own ``internal_id``.
    """
    spans = materialize(lifecycle_spans(obs).select("id", "date_added", "date_sold"), "lifecycle_spans")
    payload = [c for c in obs.columns if c not in ("snapshot_date", "snapshot_name", "scraped_at")]
    rows = first_day_rows(obs, spans).select(*payload, "date_added", "date_sold")
    keyed = assign_surrogate_keys(rows, start_key)
    return keyed.select("internal_id", *payload, "date_added", "date_sold")


# ---------------------------------------------------------------- events


def flow_events(pres: DataFrame, cal: DataFrame) -> DataFrame:
    """Added, sold and reactivated events per calendar date.

    ``pres`` holds ``(id, snapshot_date, n_rows)`` sightings; it may also hold
    seed sightings outside ``cal`` (earlier state), which count as history but
    produce no events of their own.
    """
    w = Window.partitionBy("id").orderBy("snapshot_date")
    seq = pres.select(
        "id",
        "snapshot_date",
        "n_rows",
        F.lag("snapshot_date").over(w).alias("prev_seen"),
        F.lead("snapshot_date").over(w).alias("next_seen"),
    )
    c = F.broadcast(cal.select("snapshot_date", "prev_date", "next_date"))
    at = seq.join(c, "snapshot_date")
    # Additions and returns are dated on the sighting day itself, a sale on the
    # next calendar day when the id is missing there. One pass counts all three.
    days = at.groupBy("snapshot_date", "next_date").agg(
        F.sum(F.when(F.col("prev_seen").isNull(), F.col("n_rows")).otherwise(0)).alias("added"),
        F.count_if(
            F.col("prev_seen").isNotNull()
            & (F.col("prev_date").isNull() | (F.col("prev_seen") != F.col("prev_date")))
        ).alias("reactivated"),
        F.count_if(
            F.col("next_date").isNotNull()
            & (F.col("next_seen").isNull() | (F.col("next_seen") != F.col("next_date")))
        ).alias("sold"),
    )
    none = F.lit(0).cast("long")
    on_day = F.struct("snapshot_date", "added", "reactivated", none.alias("sold"))
    next_day = F.struct(F.col("next_date").alias("snapshot_date"), none.alias("added"), none.alias("reactivated"), "sold")
    events = days.select(F.inline(F.array(on_day, next_day))).groupBy("snapshot_date")
    events = events.agg(*(F.sum(c).alias(c) for c in ("added", "reactivated", "sold")))
    out = (
        cal.select("snapshot_date")
        .join(events, "snapshot_date", "left")
        .select(
            "snapshot_date",
            F.coalesce("added", F.lit(0)).cast("long").alias("added"),
            F.coalesce("sold", F.lit(0)).cast("long").alias("sold"),
            F.coalesce("reactivated", F.lit(0)).cast("long").alias("reactivated"),
        )
    )
    return out


def flow_counts_with_totals(events: DataFrame) -> DataFrame:
    totals = events.agg(
        F.lit(None).cast("date").alias("snapshot_date"),
        F.sum("added").cast("long").alias("added"),
        F.sum("sold").cast("long").alias("sold"),
        F.sum("reactivated").cast("long").alias("reactivated"),
    )
    return events.unionByName(totals)


def snapshot_flow_counts(obs: DataFrame) -> DataFrame:
    """Per date: listings added, sold and reactivated, plus a totals row."""
    pres = presence(obs)
    return flow_counts_with_totals(flow_events(pres, calendar_of(pres)))


def ledger_rows(events: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """Ledger records for applied snapshot dates, from their flow counts."""
    from lotwatch.sources.snapshots import snapshot_name_of

    return events.select(
        snapshot_name_of("snapshot_date").alias("snapshot_name"),
        F.lit(processed_at).cast(T.TimestampNTZType()).alias("processed_at"),
        F.col("added").alias("records_added"),
        F.col("sold").alias("records_sold"),
        F.col("reactivated").alias("records_reactivated"),
    )


def ledger_append(ledger: DataFrame | None, new_records: DataFrame) -> DataFrame:
    """New ledger records whose snapshot name is not yet recorded."""
    fresh = new_records.dropDuplicates(["snapshot_name"])
    if ledger is None:
        return fresh
    return fresh.join(ledger.select("snapshot_name"), "snapshot_name", "left_anti")


def listing_episodes(obs: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar days on which each id was online."""
    cal = calendar_of(presence(obs))
    newest = cal.agg(F.max("day_index").alias("_newest"))
    pres = presence(obs).join(F.broadcast(cal.select("snapshot_date", "day_index")), "snapshot_date")
    w = Window.partitionBy("id").orderBy("day_index")
    islands = pres.withColumn("_island", F.col("day_index") - F.row_number().over(w))
    runs = islands.groupBy("id", "_island").agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("dates_present"),
        F.max("day_index").alias("_last_index"),
    )
    we = Window.partitionBy("id").orderBy("first_date")
    return runs.crossJoin(F.broadcast(newest)).select(
        "id",
        F.row_number().over(we).cast("int").alias("episode"),
        "first_date",
        "last_date",
        "dates_present",
        (F.col("_last_index") < F.col("_newest")).alias("ended"),
    )


#: What makes up a version of a listing.
VERSIONED_COLUMNS = ("name", "price", "tachometer", "deal_type", "premise_data")


def listing_version_history(obs: DataFrame) -> DataFrame:
    """One dated version per unchanged state of each listing.

    A day's state takes each column's lowest value among the listing's rows of
    that day. A version ends when a value changes or a snapshot day lacks the
    listing.
    """
    cal = calendar_of(presence(obs)).select("snapshot_date", "prev_date", "next_date")
    state = F.struct(*VERSIONED_COLUMNS)
    days = obs.groupBy("id", "snapshot_date").agg(*(F.min(c).alias(c) for c in VERSIONED_COLUMNS))
    by_day = Window.partitionBy("id").orderBy("snapshot_date")
    goes_on = F.lag("snapshot_date").over(by_day).eqNullSafe(F.col("prev_date")) & F.lag(state).over(by_day).eqNullSafe(state)
    numbered = (
        days.join(F.broadcast(cal), "snapshot_date").withColumn("starts", F.when(goes_on, 0).otherwise(1))
        .withColumn("version", F.sum("starts").over(by_day).cast("int"))
    )
    return numbered.groupBy("id", "version").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"),
        *(F.min(c).alias(c) for c in VERSIONED_COLUMNS),
        F.bool_or(F.col("next_date").isNull()).alias("is_current"),
    )


# ---------------------------------------------------------------- state merge


def _state_payload_select(new_rows: DataFrame, state: DataFrame) -> list[Column]:
    """Cast new rows to the stored state's column types (text in the state)."""
    out = []
    types = {f.name: f.dataType for f in state.schema.fields}
    new_types = {f.name: f.dataType for f in new_rows.schema.fields}
    for name in state.columns:
        if name in new_types:
            c = F.col(name)
            if isinstance(types[name], T.StringType) and isinstance(new_types[name], T.BooleanType):
                c = bool_text(c)
            out.append(c.cast(types[name]).alias(name))
        else:
            out.append(F.lit(None).cast(types[name]).alias(name))
    return out


def with_new_sale_dates(state: DataFrame, spans: DataFrame, first_pending: DataFrame) -> DataFrame:
    """The stored rows, each with its ``date_sold`` after the pending snapshots.

    The dates are worked out on ids and dates alone. Only rows whose date
    changes then meet it in a join; the others are copied as they are read.
    """
    seen = spans.select("id", "last_seen", F.col("date_sold").alias("_next_sold"))
    date_sold = (
        F.when(F.col("last_seen").isNotNull(), F.col("_next_sold"))
        .when(F.col("date_sold").isNull(), F.col("_first_pending"))
        .otherwise(F.col("date_sold"))
    ).cast("date")
    dated = state.select("id", "date_sold").distinct().join(seen, "id", "left").crossJoin(F.broadcast(first_pending))
    changed = dated.where(~date_sold.eqNullSafe(F.col("date_sold").cast("date")))
    changed = materialize(changed.select(F.col("id").alias("_id"), F.col("date_sold").alias("_old_sold"), date_sold.alias("_new_sold")), "changed_sale_dates")
    keys, bits = changed.select(F.xxhash64("_id", "_old_sold").alias("_row")), bits_for(changed.count())
    rows = state.withColumn("_row", F.xxhash64("id", "date_sold"))
    kept = may_match(rows, keys, "_row", bits, matching=False).withColumn("date_sold", F.col("date_sold").cast("date"))
    same_row = F.col("id").eqNullSafe(F.col("_id")) & F.col("date_sold").eqNullSafe(F.col("_old_sold"))
    moved = may_match(rows, keys, "_row", bits).join(changed.withColumn("_moved", F.lit(True)), same_row, "left")
    moved = moved.withColumn("date_sold", F.when(F.col("_moved"), F.col("_new_sold")).otherwise(F.col("date_sold").cast("date")))
    return kept.select(*state.columns).unionByName(moved.select(*state.columns))


def merge_into_state(
    state: DataFrame,
    pending_obs: DataFrame,
    processed_through: dt.date,
) -> tuple[DataFrame, DataFrame]:
    """Apply every pending snapshot, oldest first, to a stored lifecycle state.

    Returns ``(new_state, events)``: the whole new state, one row per stored row
    plus each added row, and per pending date its added, sold and reactivated
    counts. Stored rows keep key, payload and ``date_added``; rows active in the
    state count as seen on ``processed_through``.
    """
    cal = calendar_of(pending_obs)
    first_pending = cal.agg(F.min("snapshot_date").alias("_first_pending"))
    spans = materialize(lifecycle_spans(pending_obs), "lifecycle_spans")
    updated = with_new_sale_dates(state, spans, first_pending)

    new_ids = materialize(spans.join(state.select("id").distinct(), "id", "left_anti"), "new_listings")
    new_rows = first_day_rows(pending_obs, new_ids)
    max_key = state.agg(F.coalesce(F.max("internal_id"), F.lit(0)).cast("long").alias("_max_key"))
    keyed = assign_surrogate_keys(new_rows.crossJoin(F.broadcast(max_key)), F.col("_max_key"))
    added = keyed.select(*_state_payload_select(keyed, state))

    new_state = updated.unionByName(added)

    # Events: stored active ids are seen on processed_through; stored sold ids
    # were seen at some earlier time outside the calendar.
    # The base day joins the calendar so that sales on the first pending day
    # are seen; its own (empty) row is dropped from the result.
    base = F.lit(processed_through).cast("date")
    long_ago = F.lit(dt.date(1000, 1, 1))
    seeds = state.groupBy("id").agg(
        F.when(F.count_if(F.col("date_sold").isNull()) > 0, base)
        .otherwise(long_ago)
        .alias("snapshot_date")
    ).withColumn("n_rows", F.lit(0).cast("long"))
    base_day = pending_obs.sparkSession.createDataFrame([(processed_through,)], "snapshot_date date")
    event_cal = calendar_of(cal.select("snapshot_date").unionByName(base_day))
    pres = presence(pending_obs).unionByName(seeds.select("id", "snapshot_date", "n_rows"))
    events = flow_events(pres, event_cal).where(F.col("snapshot_date") > base)
    return new_state, events


def new_listings(state: DataFrame, snapshot_obs: DataFrame, day: dt.date) -> DataFrame:
    """Snapshot rows whose id the state has never seen, repeated rows kept."""
    return snapshot_obs.join(state.select("id").distinct(), "id", "left_anti").withColumn(
        "date_added", F.lit(day).cast("date")
    )


def sold_listings(state: DataFrame, snapshot_obs: DataFrame, day: dt.date) -> DataFrame:
    """Active stored ids missing from the snapshot, sold on that snapshot's date."""
    active = state.where(F.col("date_sold").isNull()).select("id").distinct()
    return active.join(snapshot_obs.select("id"), "id", "left_anti").select(
        "id", F.lit(day).cast("date").alias("date_sold")
    )


def reactivated_listings(state: DataFrame, snapshot_obs: DataFrame) -> DataFrame:
    """Sold stored ids that reappear in the snapshot, with their stored dates."""
    sold = state.groupBy("id").agg(
        F.min("date_added").alias("date_added"),
        F.max("date_sold").alias("previous_date_sold"),
    ).where(F.col("previous_date_sold").isNotNull())
    return sold.join(snapshot_obs.select("id"), "id", "left_semi")


def refresh_delta(old_keys: DataFrame, new_keys: DataFrame, key: str = "internal_id") -> DataFrame:
    """Keys added, removed and kept between two versions of a table."""
    o = old_keys.select(F.col(key).alias("_k")).distinct().withColumn("_old", F.lit(True))
    n = new_keys.select(F.col(key).alias("_k")).distinct().withColumn("_new", F.lit(True))
    j = o.join(n, "_k", "full_outer")
    return j.agg(
        F.count_if(F.col("_old").isNull()).cast("long").alias("added"),
        F.count_if(F.col("_new").isNull()).cast("long").alias("removed"),
        F.count_if(F.col("_old").isNotNull() & F.col("_new").isNotNull()).cast("long").alias("kept"),
    )


def changed_keys(old: DataFrame | None, new: DataFrame, key: str = "internal_id") -> DataFrame:
    """The keys that only one of two versions of a table has, as ``added`` or ``removed``."""
    fresh = new.select(key).distinct()
    if old is None:
        return fresh.withColumn("change", F.lit("added"))
    stored = old.select(key).distinct()
    added = fresh.join(stored, key, "left_anti").withColumn("change", F.lit("added"))
    return added.unionByName(stored.join(fresh, key, "left_anti").withColumn("change", F.lit("removed")))


def late_snapshot_status(calendar: DataFrame, high_water: dt.date) -> DataFrame:
    """Snapshots in arrival order, each applied or rejected as late.

    A snapshot is applied when dated after every date applied before it; the
    high-water mark at its arrival is the running maximum of earlier dates.
    The calendar has one row per delivery, so the arrival-ordered window is small.
    """
    dated = calendar.where(F.col("snapshot_date").isNotNull())
    w = Window.orderBy("arrived_at", "snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    mark = F.greatest(F.lit(high_water), F.coalesce(F.max("snapshot_date").over(w), F.lit(high_water)))
    with_mark = dated.withColumn("high_water_date", mark.cast("date"))
    return with_mark.select(
        "snapshot_name",
        "snapshot_date",
        "arrived_at",
        F.when(F.col("snapshot_date") > F.col("high_water_date"), F.lit("applied"))
        .otherwise(F.lit("rejected_late"))
        .alias("status"),
        "high_water_date",
    )
