"""Market reports beyond the segment report: daily and weekly summaries,
sellers, regions, time on market, relisted and duplicated vehicles.

All of them are aggregations with map-side partial sums; none sends a whole
seller, region or manufacturer to a single task (one dealer alone holds about
a tenth of all rows).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from lotwatch.functions.json_fields import json_integer_field, json_text_field
from lotwatch.operators.lifecycle import calendar_of
from lotwatch.settings import DEFAULT_SETTINGS, PLACEHOLDER_MILEAGES, MarketSettings


def first_lifecycle_rows(lifecycle: DataFrame) -> DataFrame:
    """One row per id: its lowest ``internal_id`` row (partial ``min`` of a struct)."""
    cols = [c for c in lifecycle.columns if c not in ("id", "internal_id")]
    best = F.min(F.struct(F.col("internal_id").alias("internal_id"), *[F.col(c) for c in cols])).alias("_r")
    return lifecycle.groupBy("id").agg(best).select("id", "_r.*").select(*lifecycle.columns)


def with_premise_id(df: DataFrame) -> DataFrame:
    return df.withColumn("premise_id", json_integer_field("premise_data", "id"))


# ------------------------------------------------------------ daily / weekly


def daily_market_summary(obs: DataFrame, flow: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Per date: distinct listings online, new, sold, mean and median price.

    Prices are each listing's lowest price that day. The median is exact
    (``percentile`` keeps per-value counts, so it aggregates partially).
    ``dates`` lists the snapshot days, by default those of ``obs``; a day whose
    rows all lack an id has nothing online.
    """
    per_id = obs.groupBy("snapshot_date", "id").agg(F.min("price").alias("price"))
    day = per_id.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).cast("long").alias("online"),
        F.avg(F.col("price").cast("double")).alias("mean_price"),
        F.percentile(F.col("price").cast("double"), 0.5).alias("median_price"),
    )
    f = flow.where(F.col("snapshot_date").isNotNull()).select("snapshot_date", F.col("added").alias("new"), "sold")
    every = day.select("snapshot_date") if dates is None else dates
    return every.join(day, "snapshot_date", "left").join(f, "snapshot_date", "left").select(
        "snapshot_date",
        F.coalesce("online", F.lit(0)).cast("long").alias("online"),
        F.coalesce("new", F.lit(0)).cast("long").alias("new"),
        F.coalesce("sold", F.lit(0)).cast("long").alias("sold"),
        "mean_price",
        "median_price",
    )


def weekly_make_price_trend(obs: DataFrame, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Mean in-range asking price per manufacturer and ISO week (Monday start)."""
    priced = obs.where(F.col("price").isNotNull()).withColumn(
        "_make", json_text_field("manufacturer_data", "name")
    )
    # The lowest-price row of the day gives both price and manufacturer.
    per_id = priced.groupBy("snapshot_date", "id").agg(
        F.min(F.struct(F.col("price").alias("price"), F.col("_make").alias("manufacturer"))).alias("_low")
    )
    kept = per_id.select("snapshot_date", "id", "_low.price", "_low.manufacturer").where(
        F.col("price").between(settings.price_min, settings.price_max)
    )
    return (
        kept.withColumn("week_start", F.date_trunc("week", F.col("snapshot_date")).cast("date"))
        .groupBy("manufacturer", "week_start")
        .agg(
            F.count(F.lit(1)).cast("long").alias("observations"),
            F.count_distinct("id").cast("long").alias("listings"),
            F.avg(F.col("price").cast("double")).alias("mean_price"),
        )
    )


def approx_daily_distinct_listings(obs: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct listings per date and manufacturer."""
    return (
        obs.withColumn("manufacturer", json_text_field("manufacturer_data", "name"))
        .groupBy("snapshot_date", "manufacturer")
        .agg(F.approx_count_distinct("id", relative_error).cast("long").alias("distinct_ids"))
        .where(F.col("distinct_ids") > 0)
    )


# ------------------------------------------------------------ sellers


def dealer_inventory_report(lifecycle: DataFrame, premises: DataFrame) -> DataFrame:
    """Per seller: listings, active, sold, mean days to sell, mean first price."""
    first = with_premise_id(first_lifecycle_rows(lifecycle))
    per_seller = first.where(F.col("premise_id").isNotNull()).groupBy("premise_id").agg(
        F.count(F.lit(1)).cast("long").alias("listings"),
        F.count_if(F.col("date_sold").isNull()).cast("long").alias("active"),
        F.count_if(F.col("date_sold").isNotNull()).cast("long").alias("sold"),
        F.avg(F.datediff("date_sold", "date_added").cast("double")).alias("avg_days_to_sell"),
        F.avg(F.col("price").cast("double")).alias("avg_first_price"),
    )
    return premises.select("premise_id", "name").join(per_seller, "premise_id", "left").select(
        "premise_id",
        "name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("listings", "active", "sold")],
        "avg_days_to_sell",
        "avg_first_price",
    )


def seller_price_cut_share(lifecycle: DataFrame, events: DataFrame, premises: DataFrame) -> DataFrame:
    """Per seller: listings, listings cut at least once, their share, mean cut %."""
    sellers = with_premise_id(first_lifecycle_rows(lifecycle)).select("id", "premise_id").where(
        F.col("premise_id").isNotNull()
    )
    cuts = events.where(F.col("new_price") < F.col("old_price"))
    per_id = cuts.groupBy("id").agg(
        F.count(F.lit(1)).alias("_cuts"),
        F.sum(((F.col("old_price") - F.col("new_price")) / F.col("old_price") * 100).cast("double")).alias("_pct_sum"),
    )
    j = sellers.join(per_id, "id", "left")
    per_seller = j.groupBy("premise_id").agg(
        F.count(F.lit(1)).cast("long").alias("listings"),
        F.count_if(F.col("_cuts").isNotNull()).cast("long").alias("cut_listings"),
        (F.sum("_pct_sum") / F.sum("_cuts")).alias("avg_cut_pct"),
    )
    out = premises.select("premise_id").join(per_seller, "premise_id", "left")
    return out.select(
        "premise_id",
        F.coalesce("listings", F.lit(0)).cast("long").alias("listings"),
        F.coalesce("cut_listings", F.lit(0)).cast("long").alias("cut_listings"),
        F.when(F.col("listings") > 0, F.col("cut_listings") / F.col("listings")).alias("cut_share"),
        F.col("avg_cut_pct").cast("double").alias("avg_cut_pct"),
    )


def dealer_pricing_position(
    prepared: DataFrame, lifecycle: DataFrame, segment_key: list[str], accuracy: int = 10000
) -> DataFrame:
    """Per seller: how its active asking prices sit against their segments.

    A listing's *price ratio* is its asking price over the mean price of its
    market segment (all prepared listings of the segment, sold or not). Per
    seller with active listings: their count, median and mean ratio, and the
    share priced above the segment mean. A median ratio above 1 marks a seller
    who prices above the market.

    The segment means are a partial aggregate joined back on the segment key,
    so a large segment is a skewed join partition that adaptive execution can
    split, never one window. The median is ``percentile_approx`` (a bounded
    sketch merged across partitions, exact below ``accuracy`` listings per
    seller), since an exact median would hold every value of one seller.
    """
    seg = F.struct(*[F.col(c) for c in segment_key]).alias("seg")
    means = prepared.groupBy(seg).agg(F.avg("price").alias("_segment_mean"))
    active = prepared.where(F.col("date_sold_valid").isNull()).select("id", seg, "price")
    sellers = with_premise_id(first_lifecycle_rows(lifecycle)).select("id", "premise_id").where(
        F.col("premise_id").isNotNull()
    )
    rows = active.join(means, "seg").join(sellers, "id").where(F.col("_segment_mean") > 0)
    ratio = F.col("price") / F.col("_segment_mean")
    return rows.groupBy("premise_id").agg(
        F.count(F.lit(1)).cast("long").alias("active_listings"),
        F.percentile_approx(ratio, 0.5, accuracy).alias("median_price_ratio"),
        F.avg(ratio).alias("mean_price_ratio"),
        F.avg(F.when(ratio > 1, 1.0).otherwise(0.0)).alias("share_above_segment_mean"),
    )


def seller_response_to_cuts(offers: DataFrame, cuts: DataFrame, premises: DataFrame) -> DataFrame:
    """Per seller: days until listings are first cut in price, and until they sell.

    ``offers`` has one row per listing; ``cuts`` are price events, of which only
    cuts on or after the listing's addition count. ``correlation``, the same on
    every row, compares both means over the sellers that have both, each weighing
    the same: above 0, sellers who cut sooner sell faster.
    """
    listings = offers.where(F.col("premise_id").isNotNull()).select("id", "premise_id", "date_added", "date_sold")
    fallen = cuts.where(F.col("new_price") < F.col("old_price")).select("id", "change_date")
    first = fallen.join(listings.select("id", "date_added"), "id").where(F.col("change_date") >= F.col("date_added"))
    first = first.groupBy("id").agg(F.min("change_date").alias("first_cut"))
    days_to = {c: F.datediff(c, "date_added").cast("double") for c in ("first_cut", "date_sold")}
    sellers = listings.join(first, "id", "left").groupBy("premise_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("first_cut").alias("cut_listings"), F.avg(days_to["first_cut"]).alias("avg_days_to_first_cut"),
        F.count("date_sold").alias("sold"), F.avg(days_to["date_sold"]).alias("avg_days_to_sale"),
    )
    out = premises.select("premise_id").join(sellers, "premise_id", "left").na.fill(0, ["listings", "cut_listings", "sold"])
    means = F.col("avg_days_to_first_cut"), F.col("avg_days_to_sale")
    both = out.where(means[0].isNotNull() & means[1].isNotNull())
    # Means that never vary correlate with nothing; one seller is such a case.
    varies = (F.min(means[0]) < F.max(means[0])) & (F.min(means[1]) < F.max(means[1]))
    overall = both.agg(F.when(varies, F.corr(*means)).alias("correlation"))
    return out.crossJoin(F.broadcast(overall))


# ------------------------------------------------------------ time on market


def time_on_market_survival(lifecycle: DataFrame, newest_date: Column) -> DataFrame:
    """Kaplan-Meier share of listings still unsold after each event duration.

    Sold ids are events at ``date_sold - date_added``; active ids are censored
    at ``newest + 1 - date_added``. Rows are first reduced to one cell per
    manufacturer and duration (bounded by the span in days); the survival
    curve is then two running sums over those cells.
    """
    first = first_lifecycle_rows(lifecycle).withColumn("manufacturer", json_text_field("manufacturer_data", "name"))
    sold = F.col("date_sold").isNotNull()
    dur = F.when(sold, F.datediff("date_sold", "date_added")).otherwise(
        F.datediff(F.date_add(newest_date, 1), F.col("date_added"))
    )
    cells = first.withColumn("days", dur.cast("int")).groupBy("manufacturer", "days").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(sold).alias("sold")
    )
    w_risk = Window.partitionBy("manufacturer").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    with_risk = cells.withColumn("at_risk", F.sum("_n").over(w_risk)).where(F.col("sold") > 0)
    factor = (1 - F.col("sold") / F.col("at_risk")).cast("double")
    w_up = Window.partitionBy("manufacturer").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    # The running product of factors is exp of a running sum of logs; a zero
    # factor (everyone at risk sold) makes every later survival exactly 0.
    zero_seen = F.max((factor == 0).cast("int")).over(w_up)
    log_sum = F.sum(F.when(factor > 0, F.log(factor)).otherwise(F.lit(0.0))).over(w_up)
    survival = F.when(zero_seen == 1, F.lit(0.0)).otherwise(F.exp(log_sum))
    return with_risk.select(
        "manufacturer",
        "days",
        F.col("at_risk").cast("long").alias("at_risk"),
        F.col("sold").cast("long").alias("sold"),
        survival.alias("survival"),
    )


# ------------------------------------------------------------ depreciation


def purchase_shortlist(prepared: DataFrame, asking: DataFrame, report: DataFrame, segment: list[str]) -> DataFrame:
    """Unsold listings asked for at most their segment's highest price worth paying.

    ``asking`` has today's ``asking_price`` per id. The margin is what the
    recommended price leaves over it, NULL without a recommendation.
    """
    offers = prepared.where("date_sold_valid is null").select("id", F.struct(*segment).alias("segment")).join(asking, "id")
    advice = report.select(
        F.struct(*segment).alias("segment"), "max_buy_price", F.nullif("recommended_price", F.lit(0.0)).alias("recommended_price"),
        "risk_score", "low_risk_flag",
    )
    return offers.join(advice, "segment").where("asking_price <= max_buy_price").select(
        "id", "segment.manufacturer", "segment.model", "asking_price", "max_buy_price", "recommended_price",
        (F.col("recommended_price") - F.col("asking_price")).alias("margin"), "risk_score", "low_risk_flag",
    )


def model_year_depreciation(prepared: DataFrame) -> DataFrame:
    """Per make, model and model year: mean asking price and the loss per year of age.

    ``depreciation_pct`` compares a model year with the year one newer of the
    same make and model: the share of the newer year's mean price that one
    more year of age costs. It is NULL when the newer year has no listings.
    Listings are first reduced to one cell per make, model and year, so the
    window runs over at most one row per model year.
    """
    cells = prepared.groupBy("manufacturer", "model", "model_year").agg(
        F.count(F.lit(1)).cast("long").alias("listings"),
        F.avg(F.col("price").cast("double")).alias("mean_price"),
    )
    w = Window.partitionBy("manufacturer", "model").orderBy("model_year")
    newer_year = F.lead("model_year").over(w)
    newer_mean = F.lead("mean_price").over(w)
    out = cells.withColumn(
        "newer_year_mean_price", F.when(newer_year == F.col("model_year") + 1, newer_mean)
    )
    return out.withColumn(
        "depreciation_pct",
        F.when(
            F.col("newer_year_mean_price") != 0,
            (F.col("newer_year_mean_price") - F.col("mean_price")) / F.col("newer_year_mean_price") * 100,
        ),
    )


# ------------------------------------------------------------ relisting


def relisted_vehicles(lifecycle: DataFrame, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Pairs (old, new) of one dealer's stock code relisted within two weeks.

    A range join on dates written as an equi-join: dates are cut into
    buckets as wide as the window plus one day, and each sold listing looks in
    its own bucket and the next, so only near candidates are ever paired.
    """
    width = settings.relist_window_days + 1
    first = with_premise_id(first_lifecycle_rows(lifecycle)).where(
        F.col("premise_id").isNotNull() & F.col("custom_id").isNotNull()
    )
    epoch = F.lit(dt.date(1970, 1, 1))
    old = first.where(F.col("date_sold").isNotNull()).select(
        F.col("id").alias("old_id"),
        "premise_id",
        "custom_id",
        "date_sold",
        F.explode(
            F.array(
                F.floor(F.datediff("date_sold", epoch) / width),
                F.floor(F.datediff("date_sold", epoch) / width) + 1,
            )
        ).alias("_bucket"),
    )
    new = first.select(
        F.col("id").alias("new_id"),
        "premise_id",
        "custom_id",
        F.col("date_added").alias("new_date_added"),
        F.floor(F.datediff("date_added", epoch) / width).alias("_bucket"),
    )
    j = old.join(new, ["premise_id", "custom_id", "_bucket"])
    gap = F.datediff("new_date_added", "date_sold")
    return j.where(
        (F.col("old_id") != F.col("new_id")) & (gap >= 0) & (gap <= settings.relist_window_days)
    ).select(
        "old_id",
        "new_id",
        "premise_id",
        "custom_id",
        "date_sold",
        "new_date_added",
        gap.cast("int").alias("gap_days"),
    )


def near_duplicate_listings(lifecycle: DataFrame, obs: DataFrame) -> DataFrame:
    """Listings that offer the same vehicle at the same time under several ids.

    A vehicle is identified by make, model, manufacture date, exact mileage,
    fuel and gearbox (placeholder mileages are ignored). Two ids are
    duplicates when both are online on a common snapshot date. Output: one
    row per duplicated id with the group's key, size and seller count, and the
    days it was online together with another id of its group. Groups are
    counted, never collected, so a hot key stays distributed.
    """
    first = with_premise_id(first_lifecycle_rows(lifecycle))
    attrs = first.select(
        "id",
        "premise_id",
        json_text_field("manufacturer_data", "name").alias("manufacturer"),
        json_text_field("model_data", "name").alias("model"),
        F.col("manufacturing_date").cast("string").alias("manufacturing_date"),
        F.col("tachometer").cast("long").alias("mileage"),
        json_text_field("fuel_data", "name").alias("fuel"),
        json_text_field("gearbox_data", "name").alias("gearbox"),
    )
    identified = attrs.where(
        F.col("manufacturer").isNotNull()
        & F.col("model").isNotNull()
        & F.col("manufacturing_date").isNotNull()
        & (F.col("mileage") > 0)
        & ~F.col("mileage").isin(*PLACEHOLDER_MILEAGES)
    ).withColumn(
        "vehicle_key",
        F.sha2(
            F.to_json(F.struct("manufacturer", "model", "manufacturing_date", "mileage", "fuel", "gearbox")), 256
        ),
    )
    online = obs.select("id", "snapshot_date").distinct().join(identified.select("id", "vehicle_key"), "id")
    together = online.groupBy("vehicle_key", "snapshot_date").agg(F.count(F.lit(1)).alias("_ids_that_day"))
    shared = online.join(together.where(F.col("_ids_that_day") > 1), ["vehicle_key", "snapshot_date"], "left_semi")
    per_id = shared.groupBy("vehicle_key", "id").agg(
        F.count(F.lit(1)).cast("long").alias("days_together"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
    )
    with_seller = per_id.join(identified.select("id", "premise_id", "manufacturer", "model", "mileage"), "id")
    group = with_seller.groupBy("vehicle_key").agg(
        F.count(F.lit(1)).cast("long").alias("group_ids"),
        F.count_distinct("premise_id").cast("long").alias("group_sellers"),
    )
    return with_seller.join(group, "vehicle_key").select(
        "vehicle_key",
        "id",
        "premise_id",
        "manufacturer",
        "model",
        "mileage",
        "group_ids",
        "group_sellers",
        "days_together",
        "first_date",
        "last_date",
    )


def newest_calendar_date(obs: DataFrame) -> Column:
    """Scalar subquery-free newest date: use via a one-row broadcast join."""
    return F.col("_newest_date")


def with_newest_date(df: DataFrame, obs: DataFrame) -> DataFrame:
    newest = calendar_of(obs).agg(F.max("snapshot_date").alias("_newest_date"))
    return df.crossJoin(F.broadcast(newest))
