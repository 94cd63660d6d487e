"""The segment report as it would have been published on each day of a range.

Rerunning the whole pipeline once per day would rescan everything per day.
Instead, one plan expands every fact across the report days it is valid for:

* a listing's sighting on day ``s`` is its *last* sighting for the report days
  from ``s`` up to the day before its next sighting, and on those days it
  counts as sold on the calendar day after ``s`` once that day has passed;
* a listing's price history up to a change day ``c`` is valid for the report
  days from ``c`` up to the day before its next change.

Each expansion is ``explode(sequence(lo, hi))`` on a single row, with no join
of all pairs, and yields exactly one row per listing and report day. The
segment metrics then run once with the report day as an extra grouping key.
Listing attributes are frozen at first sight, so they do not depend on the day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from lotwatch.operators import lifecycle as lc
from lotwatch.operators import prepare as pp
from lotwatch.operators import segments as sg
from lotwatch.settings import DEFAULT_SETTINGS, MarketSettings
from lotwatch.sources.storage import work_root

DAY = "snapshot_date"


def last_sighting_by_day(obs: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per listing and report day: the sale date known on that day (or NULL)."""
    cal = lc.calendar_of(obs).select(F.col("snapshot_date").alias("s"), F.col("next_date").alias("_next_cal"))
    pres = lc.presence(obs).select("id", F.col("snapshot_date").alias("s"))
    seq = pres.withColumn("_next_seen", F.lead("s").over(Window.partitionBy("id").orderBy("s")))
    lo = F.greatest(F.col("s"), F.lit(first_day))
    hi = F.least(F.coalesce(F.date_sub("_next_seen", 1), F.lit(last_day)), F.lit(last_day))
    spread = seq.join(F.broadcast(cal), "s").where(lo <= hi).select(
        "id", "s", "_next_cal", F.explode(F.sequence(lo, hi)).alias(DAY)
    )
    return spread.select(
        "id", DAY, F.when(F.col("_next_cal") <= F.col(DAY), F.col("_next_cal")).alias("date_sold_valid")
    )


def history_by_day(history: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per listing and report day: first old price, last new price and changes so far."""
    order = F.struct("change_date", "source", "old_price", "new_price")
    per_day = history.groupBy("id", "change_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.col("new_price").cast("double"), order).alias("end_price"),
        F.min_by(F.col("old_price").cast("double"), order).alias("_first_old"),
    )
    w = Window.partitionBy("id").orderBy("change_date")
    cum = per_day.select(
        "id",
        "change_date",
        "end_price",
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("price_changes"),
        F.first("_first_old").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("start_price"),
        F.lead("change_date").over(w).alias("_next_change"),
    )
    lo = F.greatest(F.col("change_date"), F.lit(first_day))
    hi = F.least(F.coalesce(F.date_sub("_next_change", 1), F.lit(last_day)), F.lit(last_day))
    spread = cum.where(lo <= hi).select("*", F.explode(F.sequence(lo, hi)).alias(DAY))
    ok = F.col("start_price").isNotNull() & F.col("end_price").isNotNull() & (F.col("start_price") != 0)
    drop = F.col("start_price") - F.col("end_price")
    return spread.select(
        "id",
        DAY,
        F.when(ok, drop).alias("price_drop_abs"),
        F.when(ok, drop / F.col("start_price") * 100).alias("price_drop_pct"),
        "price_changes",
    )


def prepared_by_day(
    listings: DataFrame, obs: DataFrame, first_day: dt.date, last_day: dt.date, settings: MarketSettings, dates: DataFrame | None
) -> DataFrame:
    """The prepared rows behind the report of each snapshot day of the range."""
    base = pp.filter_market_scope(pp.dedupe_latest(pp.coerce_types(listings)), settings).drop("date_sold")
    days = last_sighting_by_day(obs, first_day, last_day)
    # One row per snapshot day: small, so broadcast.
    calendar = lc.calendar_of(obs if dates is None else dates).select(F.col("snapshot_date").alias(DAY))
    p = base.join(days.join(F.broadcast(calendar), DAY, "left_semi"), "id")
    run = F.date_add(F.col(DAY), 1)
    sold = F.col("date_sold_valid").isNotNull()
    p = (
        p.withColumn("days_on_market", F.when(sold, F.datediff("date_sold_valid", "date_added")).cast("int"))
        .withColumn("days_on_sale_now", F.when(~sold, F.datediff(run, F.col("date_added"))).cast("int"))
        .withColumn("in_cohort", F.col("date_added") >= F.date_sub(run, settings.liquidity_days))
    )
    return pp.mileage_bands(p)


def _report_of(p: DataFrame, history: DataFrame, first_day: dt.date, last_day: dt.date, settings: MarketSettings) -> DataFrame:
    sold = p.where(F.col("date_sold_valid").isNotNull())
    h = history.join(sold.select("id").distinct(), "id", "left_semi")
    drops = history_by_day(h, first_day, last_day).join(sold.select("id", DAY), ["id", DAY], "left_semi")
    metrics = sg.segment_metrics(p, drops, None, settings, by=[DAY])
    return sg.finish_report(metrics, None, settings).select(DAY, *[c for c in sg.REPORT_COLUMNS if c != DAY])


def segment_report_history(
    listings: DataFrame,
    obs: DataFrame,
    history: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    settings: MarketSettings = DEFAULT_SETTINGS,
    dates: DataFrame | None = None,
) -> DataFrame:
    """One report row per snapshot day D of the range and segment, as published on D + 1.

    ``listings`` is the standardized lifecycle over all snapshots, ``obs`` the
    dated observations and ``history`` the stored log plus span events (with
    ``source``). Day D sees only snapshots and events dated on or before D.
    ``dates`` lists the snapshot days, by default those of ``obs``.
    """
    p = prepared_by_day(listings, obs, first_day, last_day, settings, dates)
    return _report_of(p, history, first_day, last_day, settings)


def report_backtest(
    listings: DataFrame,
    obs: DataFrame,
    history: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    settings: MarketSettings = DEFAULT_SETTINGS,
    dates: DataFrame | None = None,
    horizon_days: int = 14,
) -> DataFrame:
    """How many cars on sale sold within ``horizon_days``, by what the report of the day said.

    Cars unsold on a snapshot day are grouped by the risk level of their segment
    and by whether they were priced at most as recommended, both from that day's
    report, which later snapshots cannot change. The outcome is the one known
    ``horizon_days`` later: a car that left and came back by then counts as unsold.
    """
    work_root(obs.sparkSession)
    # The report and the cars it is tested on come from the same rows.
    p = prepared_by_day(listings, obs, first_day, last_day, settings, dates).checkpoint()
    segment = F.struct(*settings.segment_key).alias("_segment")
    report = _report_of(p, history, first_day, last_day, settings).select(DAY, segment, "risk_level", "recommended_price")
    horizon = dt.timedelta(days=horizon_days)
    later = last_sighting_by_day(obs, first_day + horizon, last_day + horizon)
    sold = later.where(F.col("date_sold_valid").isNotNull()).select("id", F.date_sub(DAY, horizon_days).alias(DAY), F.lit(1).alias("_sold"))
    position = (
        F.when(F.col("recommended_price") == 0, "none")
        .when(F.col("price") <= F.col("recommended_price"), "at_or_below").otherwise("above")
    )
    cars = p.where(F.col("date_sold_valid").isNull()).select("id", DAY, "price", segment)
    cars = cars.join(report, [DAY, "_segment"]).join(sold, ["id", DAY], "left")
    groups = cars.groupBy(DAY, "risk_level", position.alias("price_position"))
    return groups.agg(F.count(F.lit(1)).alias("listings"), F.count("_sold").alias(f"sold_{horizon_days}d")).withColumn(
        "sold_share", F.col(f"sold_{horizon_days}d") / F.col("listings")
    )


def report_changes(
    history: DataFrame, threshold_pct: float = 5.0, settings: MarketSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Day-over-day changes of a report history, one row per changed segment.

    ``history`` holds one report row per report day and segment
    (:func:`segment_report_history`). Each report day is compared with the
    report day before it: a segment is ``new`` when the earlier report lacked
    it, ``vanished`` when the earlier report had it and this one does not, and
    ``moved`` when both recommend a price and it changed by more than
    ``threshold_pct`` percent of the earlier one. The first report day has
    nothing to compare with and yields no rows.

    The comparison is one full outer join of the history with itself shifted
    by one report day, keyed by segment and day, so a segment only ever meets
    its own earlier row.
    """
    key = list(settings.segment_key)
    seg = F.struct(*[F.col(c) for c in key]).alias("seg")
    # One row per report day: a proven-small calendar, so it is broadcast.
    days = history.select(DAY).distinct()
    pairs = days.select(
        F.col(DAY).alias("previous_date"), F.lead(DAY).over(Window.orderBy(DAY)).alias("report_date")
    ).where(F.col("report_date").isNotNull())
    cur = history.select(seg, F.col(DAY).alias("report_date"), F.col("recommended_price").alias("_now"), F.lit(True).alias("_in_cur"))
    cur = cur.join(F.broadcast(pairs), "report_date")
    prev = history.select(seg, F.col(DAY).alias("previous_date"), F.col("recommended_price").alias("_before"), F.lit(True).alias("_in_prev"))
    prev = prev.join(F.broadcast(pairs), "previous_date")
    j = cur.join(prev, ["seg", "report_date", "previous_date"], "full")
    pct = (F.col("_now") - F.col("_before")) / F.col("_before") * 100
    moved = F.col("_now").isNotNull() & F.col("_before").isNotNull() & (F.col("_before") != 0) & (F.abs(pct) > F.lit(threshold_pct))
    change = (
        F.when(F.col("_in_prev").isNull(), F.lit("new"))
        .when(F.col("_in_cur").isNull(), F.lit("vanished"))
        .when(moved, F.lit("moved"))
    )
    out = j.withColumn("change", change).where(F.col("change").isNotNull())
    return out.select(
        "report_date",
        "previous_date",
        *[F.col(f"seg.{c}").alias(c) for c in key],
        "change",
        F.col("_before").alias("previous_recommended_price"),
        F.col("_now").alias("recommended_price"),
        F.when(F.col("_before") != 0, pct).alias("change_pct"),
    )
