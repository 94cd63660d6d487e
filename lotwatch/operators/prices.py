"""Price history: material price changes between consecutive snapshots.

A snapshot's price of a listing is its lowest non-NULL price that day (a
listing can appear twice in one snapshot). An event is a rise or cut of at
least the threshold between the previous calendar day and the day itself; no
event compares across a day the listing was absent, and small changes are not
added up.

The all-pairs job joins each day's prices to the previous calendar day's on
``(id, date)``, so the work spreads over listings *and* days: even a listing
present in every snapshot is split across tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from lotwatch.operators.lifecycle import calendar_of, daily_summary, presence
from lotwatch.settings import DEFAULT_SETTINGS, MarketSettings

PRICE = T.DecimalType(18, 2)
HISTORY_COLUMNS = ("id", "old_price", "new_price", "change_date")


def daily_prices(obs: DataFrame) -> DataFrame:
    """Lowest non-NULL price per id and snapshot date (from the shared daily summary)."""
    return (
        daily_summary(obs.where(F.col("id").isNotNull()))
        .where(F.col("price").isNotNull())
        .select("id", "snapshot_date", "price")
    )


def _material(old, new, threshold: int):
    return (new != old) & (F.abs(new - old) >= F.lit(threshold))


def _as_event(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("id").cast("long").alias("id"),
        F.col("old_price").cast(PRICE).alias("old_price"),
        F.col("new_price").cast(PRICE).alias("new_price"),
        F.col("change_date").cast("date").alias("change_date"),
    )


def price_changes(
    prev: DataFrame, new: DataFrame, change_date: dt.date, settings: MarketSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Events between two snapshots given as ``(id, price)`` rows.

    Each side is first reduced to the lowest non-NULL price per id.
    """

    def lowest(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(F.col("id").isNotNull() & F.col("price").isNotNull())
            .groupBy("id")
            .agg(F.min("price").alias(name))
        )

    j = lowest(new, "new_price").join(lowest(prev, "old_price"), "id")
    j = j.where(_material(F.col("old_price"), F.col("new_price"), settings.min_price_change))
    return _as_event(j.withColumn("change_date", F.lit(change_date)))


def price_history_all_pairs(
    obs: DataFrame, settings: MarketSettings = DEFAULT_SETTINGS, dates: DataFrame | None = None
) -> DataFrame:
    """Events between every pair of consecutive calendar dates of the span.

    ``dates`` lists the days with a snapshot. A day whose rows all lack an id is
    one of them, though ``obs`` doesn't show it; by default, the days of ``obs``.
    """
    daily = daily_prices(obs)
    cal = calendar_of(presence(obs) if dates is None else dates).select("snapshot_date", "prev_date")
    cur = daily.join(F.broadcast(cal), "snapshot_date").where(F.col("prev_date").isNotNull())
    prev = daily.select(
        "id", F.col("snapshot_date").alias("prev_date"), F.col("price").alias("old_price")
    )
    j = cur.join(prev, ["id", "prev_date"])
    j = j.where(_material(F.col("old_price"), F.col("price"), settings.min_price_change))
    return _as_event(
        j.select("id", "old_price", F.col("price").alias("new_price"), F.col("snapshot_date").alias("change_date"))
    )


def latest_pair_changes(
    obs: DataFrame, settings: MarketSettings = DEFAULT_SETTINGS, dates: DataFrame | None = None
) -> DataFrame:
    """Events between the two newest calendar dates, dated with the newer.

    The two dates come from the small calendar; only their rows are compared,
    and with fewer than two dates there is nothing. ``dates`` as in
    :func:`price_history_all_pairs`.
    """
    cal = calendar_of(obs if dates is None else dates)
    ranked = cal.select(
        "snapshot_date", F.row_number().over(Window.orderBy(F.desc("snapshot_date"))).alias("_rank")
    ).where(F.col("_rank") <= 2)
    newest = ranked.where(F.col("_rank") == 1).select(F.col("snapshot_date").alias("_new_date"))
    older = ranked.where(F.col("_rank") == 2).select(F.col("snapshot_date").alias("_old_date"))
    pair = newest.crossJoin(older)
    daily = daily_prices(obs.join(F.broadcast(ranked.select("snapshot_date")), "snapshot_date", "left_semi"))
    cur = daily.join(F.broadcast(pair), F.col("snapshot_date") == F.col("_new_date"))
    prev = daily.join(F.broadcast(pair), F.col("snapshot_date") == F.col("_old_date")).select(
        "id", F.col("price").alias("old_price")
    )
    j = cur.join(prev, "id").where(_material(F.col("old_price"), F.col("price"), settings.min_price_change))
    return _as_event(j.select("id", "old_price", F.col("price").alias("new_price"), F.col("_new_date").alias("change_date")))


def unrecorded_price_changes(events: DataFrame, log: DataFrame | None) -> DataFrame:
    """Events whose ``(id, change_date)`` the stored log does not hold yet."""
    if log is None:
        return events
    keys = log.select("id", "change_date").distinct()
    return events.join(keys, ["id", "change_date"], "left_anti").select(*events.columns)


def price_log_cleanup(log: DataFrame, settings: MarketSettings = DEFAULT_SETTINGS) -> tuple[DataFrame, DataFrame]:
    """Split a stored price log into clean events and quarantined rows.

    Clean: one row per ``(id, change_date)`` among distinct rows with both
    prices non-negative and a material change; of several, the lowest new
    price, then the lowest old price. Quarantined rows carry their ``reason``.
    """
    o, n = F.col("old_price"), F.col("new_price")
    reason = (
        F.when(o.isNull() | n.isNull(), F.lit("missing_price"))
        .when((o < 0) | (n < 0), F.lit("negative_price"))
        .when(o == n, F.lit("unchanged_price"))
        .when(F.abs(n - o) < F.lit(settings.min_price_change), F.lit("below_threshold"))
    )
    tagged = log.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull())
    best = valid.groupBy("id", "change_date").agg(
        F.min(F.struct(n.alias("new_price"), o.alias("old_price"))).alias("_best"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(o, n).alias("_distinct"),
    )
    clean = _as_event(best.select("id", "_best.old_price", "_best.new_price", "change_date"))
    # Rows not kept: invalid ones, repeats of the kept row, and losing alternatives.
    # Exact copies are counted (a partial aggregate), never ranked one by one, so a
    # row repeated millions of times is one group row until it is written out.
    kept = best.select("id", "change_date", F.col("_best.old_price").alias("_ko"), F.col("_best.new_price").alias("_kn"))
    copies = valid.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")).join(kept, ["id", "change_date"])
    is_kept = (F.col("old_price") == F.col("_ko")) & (F.col("new_price") == F.col("_kn"))
    # Copy 1 of a losing alternative is a conflicting change; every later copy is a repeat.
    first_copy = F.when(is_kept, F.lit(2)).otherwise(F.lit(1)).cast("long")
    dropped_valid = (
        copies.where(~is_kept | (F.col("_copies") > 1))
        .withColumn("_copy", F.explode(F.sequence(first_copy, F.col("_copies"))))
        .select(
            *HISTORY_COLUMNS,
            F.when(F.col("_copy") > 1, F.lit("repeated_row")).otherwise(F.lit("conflicting_change")).alias("reason"),
        )
    )
    quarantined = tagged.where(F.col("reason").isNotNull()).select(*HISTORY_COLUMNS, "reason").unionByName(
        dropped_valid
    )
    return clean, quarantined


def stored_and_new_history(log: DataFrame | None, events: DataFrame) -> DataFrame:
    """Stored log rows (source 0) and new events (source 1), as one history."""
    parts = [_as_event(events).withColumn("source", F.lit(1))]
    if log is not None:
        parts.insert(0, _as_event(log).withColumn("source", F.lit(0)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def price_history_profile(log: DataFrame) -> DataFrame:
    """One-row profile: date range, distinct days, events, mean change sizes."""
    o = F.col("old_price").cast("double")
    n = F.col("new_price").cast("double")
    return log.agg(
        F.min("change_date").alias("first_date"),
        F.max("change_date").alias("last_date"),
        F.count_distinct("change_date").cast("long").alias("distinct_days"),
        F.count(F.lit(1)).cast("long").alias("events"),
        F.avg(F.abs(n - o)).alias("avg_abs_change"),
        F.avg(F.when(o != 0, (o - n) / o * 100)).alias("avg_pct_change"),
    )


def days_to_sale_after_cut(events: DataFrame, lifecycle: DataFrame, as_of: dt.date) -> DataFrame:
    """For each sold id cut in price before its sale: last cut, cuts, days to sale."""
    sold = (
        lifecycle.where(F.col("date_sold").isNotNull() & (F.col("date_sold") <= F.lit(as_of)))
        .groupBy("id")
        .agg(F.max("date_sold").alias("date_sold"))
    )
    cuts = events.where(F.col("new_price") < F.col("old_price")).select("id", "change_date")
    j = cuts.join(sold, "id").where(F.col("change_date") <= F.col("date_sold"))
    agg = j.groupBy("id").agg(
        F.max("change_date").alias("last_cut_date"),
        F.first("date_sold").alias("date_sold"),
        F.count(F.lit(1)).alias("cuts"),
    )
    return agg.select(
        "id",
        "last_cut_date",
        "date_sold",
        "cuts",
        F.datediff("date_sold", "last_cut_date").cast("int").alias("days_to_sale"),
    )
