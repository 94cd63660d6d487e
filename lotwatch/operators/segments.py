"""Segment metrics and the segment report.

A *segment* is one value of the six-column segment key; NULL is a valid value
that equals NULL. Inside this module the key travels as one struct column
``seg``, so grouping and joining treat NULL fields as equal with plain
equi-joins.

Every metric is defined once, as an expression over additive partial sums.
The separate metric jobs and the fused report share those definitions. The
fused report pre-aggregates prepared rows to ``(segment, price)`` cells before
any segment-wide step: tiers depend only on price, so the cells carry
everything, and even a segment holding a third of all rows is reduced to its
distinct prices before the segment-wide window.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from lotwatch.settings import DEFAULT_SETTINGS, SEGMENT_KEY, MarketSettings, as_of_date

SEG = list(SEGMENT_KEY)


def seg_struct(cols=SEG) -> Column:
    return F.struct(*[F.col(c) for c in cols]).alias("seg")


def expand_seg(df: DataFrame, cols=SEG) -> DataFrame:
    rest = [c for c in df.columns if c != "seg"]
    return df.select(*[F.col(f"seg.{c}").alias(c) for c in cols], *rest)


def with_seg(df: DataFrame) -> DataFrame:
    return df.withColumn("seg", seg_struct())


def _sold() -> Column:
    return F.col("date_sold_valid").isNotNull()


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def tier_of(price: Column, c1: Column, c2: Column) -> Column:
    """1 if price <= c1, 2 if <= c2, else 3; any missing input gives 2."""
    return (
        F.when(price.isNull() | c1.isNull() | c2.isNull(), F.lit(2))
        .when(price <= c1, F.lit(1))
        .when(price <= c2, F.lit(2))
        .otherwise(F.lit(3))
    ).cast("int")


def tier_limits(min_price: Column, max_price: Column) -> tuple[Column, Column]:
    """Equal-width thirds of the segment's price range, rounded half to even."""
    span = max_price - min_price
    c1 = F.rint(min_price + span / 3).cast("long")
    c2 = F.rint(min_price + 2 * span / 3).cast("long")
    return c1, c2


def percent_share(part: Column, total: Column) -> Column:
    """part / total * 100 rounded half to even to 2 decimals; 0 with no total."""
    pct = part.cast("double") / total.cast("double") * 100
    return F.when(total > 0, F.rint(pct * 100) / 100).otherwise(F.lit(0.0))


def recommended_price_expr(
    s1: Column, s2: Column, m1: Column, m2: Column, settings: MarketSettings = DEFAULT_SETTINGS
) -> Column:
    """Suggested price from tier-1 and tier-2 sales; NULL without enough sales."""
    f, ded, need = settings.recommendation_factor, settings.recommendation_deduction, settings.min_sales

    def clamp(v: Column) -> Column:
        x = F.lit(f) * v - F.lit(ded)
        return F.when(x < 0, F.lit(0.0)).otherwise(x)

    return (
        F.when((s1 >= s2) & (s1 >= need), clamp(m1))
        .when((s2 > s1) & (s2 >= need), clamp((F.coalesce(m1, m2) + m2) / 2))
        .cast("double")
    )


def max_buy_price_expr(
    s1: Column, s2: Column, s3: Column, mn: Column, mx: Column, c1: Column, c2: Column,
    settings: MarketSettings = DEFAULT_SETTINGS,
) -> Column:
    """90% of the midpoint of the best-selling tier; ties go to the cheaper tier."""
    base = (
        F.when((s1 >= s2) & (s1 >= s3) & (s1 > 0), (mn + c1) / 2)
        .when((s2 >= s1) & (s2 >= s3) & (s2 > 0), (c1 + c2) / 2)
        .when(s3 > 0, (c2 + mx) / 2)
        .otherwise(mn)
    )
    return F.rint(base.cast("double") * F.lit(settings.buy_factor)).cast("double")


def risk_columns(p: Column, d: Column) -> list[Column]:
    """Risk percentage, score, flag and level from tier-1 sales share and speed."""
    p = F.coalesce(p, F.lit(0.0))
    d = F.coalesce(d, F.lit(0.0))
    risk_pct = F.least(F.greatest(F.lit(100.0) - p, F.lit(0.0)), F.lit(100.0))
    penalty = F.when(d > 60, F.lit(30.0)).when(d > 30, F.lit(10.0)).otherwise(F.lit(0.0))
    score = F.least(F.lit(100.0), risk_pct + penalty)
    flag = (p > 50) & (d < 30)
    return [
        risk_pct.cast("double").alias("risk_percent"),
        score.cast("double").alias("risk_score"),
        flag.alias("low_risk_flag"),
        F.when(flag, F.lit("low")).otherwise(F.lit("high")).alias("risk_level"),
    ]


# ------------------------------------------------------------ separate jobs


def segment_price_stats(prepared: DataFrame) -> DataFrame:
    """Per segment: min, mean, max price, listing count and the tier limits."""
    agg = with_seg(prepared).groupBy("seg").agg(
        F.min("price").cast("double").alias("min_price"),
        F.avg("price").cast("double").alias("avg_price"),
        F.max("price").cast("double").alias("max_price"),
        F.count(F.lit(1)).alias("total_count"),
    )
    c1, c2 = tier_limits(F.col("min_price"), F.col("max_price"))
    return expand_seg(agg.withColumn("cat1_limit", c1).withColumn("cat2_limit", c2))


def assign_price_tier(prepared: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Every prepared row with its segment's limits and its tier 1..3.

    The limits table has one row per segment; Spark's adaptive execution
    broadcasts it when its measured size is small and shuffles otherwise.
    """
    stats = stats if stats is not None else segment_price_stats(prepared)
    limits = with_seg(stats).select("seg", "cat1_limit", "cat2_limit")
    joined = with_seg(prepared).join(limits, "seg", "left")
    return joined.withColumn(
        "price_tier", tier_of(F.col("price"), F.col("cat1_limit"), F.col("cat2_limit"))
    ).drop("seg")


def _tier_aggs() -> list[Column]:
    sold = _sold()
    t = F.col("price_tier")
    return [
        F.count_if(sold & (t == 1)).alias("sold_in_cat1"),
        F.count_if(sold & (t == 2)).alias("sold_in_cat2"),
        F.count_if(sold & (t == 3)).alias("sold_in_cat3"),
    ]


def _with_percents(df: DataFrame) -> DataFrame:
    total = F.col("sold_in_cat1") + F.col("sold_in_cat2") + F.col("sold_in_cat3")
    return (
        df.withColumn("percent_sold_in_cat1", percent_share(F.col("sold_in_cat1"), total))
        .withColumn("percent_sold_in_cat2", percent_share(F.col("sold_in_cat2"), total))
        .withColumn("percent_sold_in_cat3", percent_share(F.col("sold_in_cat3"), total))
    )


def tier_sales(tiered: DataFrame) -> DataFrame:
    """Sold listings per tier and each tier's share of the segment's sales."""
    agg = with_seg(tiered).groupBy("seg").agg(*_tier_aggs())
    return expand_seg(_with_percents(agg))


def segment_total_sold(prepared: DataFrame) -> DataFrame:
    agg = with_seg(prepared).groupBy("seg").agg(F.count_if(_sold()).alias("total_sold"))
    return expand_seg(agg)


def segment_base_metrics(prepared: DataFrame) -> DataFrame:
    agg = with_seg(prepared).groupBy("seg").agg(
        F.avg(F.col("mileage").cast("double")).alias("avg_mileage"),
        F.avg(F.col("days_on_market").cast("double")).alias("avg_days_on_market"),
        F.avg(F.col("days_on_sale_now").cast("double")).alias("avg_days_on_sale_now"),
    )
    return expand_seg(agg)


def recommended_price(tiered: DataFrame, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    sold = _sold()
    t = F.col("price_tier")
    agg = with_seg(tiered).groupBy("seg").agg(
        F.count_if(sold & (t == 1)).alias("_s1"),
        F.count_if(sold & (t == 2)).alias("_s2"),
        F.avg(F.when(sold & (t == 1), F.col("price"))).alias("_m1"),
        F.avg(F.when(sold & (t == 2), F.col("price"))).alias("_m2"),
    )
    out = agg.select(
        "seg",
        recommended_price_expr(F.col("_s1"), F.col("_s2"), F.col("_m1"), F.col("_m2"), settings).alias(
            "recommended_price"
        ),
    )
    return expand_seg(out)


def _cohort(run_date: dt.date, settings: MarketSettings) -> Column:
    return F.col("date_added") >= F.lit(run_date - dt.timedelta(days=settings.liquidity_days))


def liquidity_30d(
    prepared: DataFrame, run_date: dt.date, settings: MarketSettings = DEFAULT_SETTINGS, by: list[str] | None = None
) -> DataFrame:
    """Among listings added in the last 30 days: total, sold, active, sold share."""
    cohort = _cohort(run_date, settings)
    if by is None:
        grouped = with_seg(prepared).groupBy("seg")
    else:
        grouped = prepared.groupBy(*by)
    agg = grouped.agg(
        F.count_if(cohort).alias("total_count_30d"),
        F.count_if(cohort & _sold()).alias("sold_30d"),
    )
    out = agg.withColumn("active_30d", F.col("total_count_30d") - F.col("sold_30d")).withColumn(
        "sell_ratio_30d", _ratio(F.col("sold_30d"), F.col("total_count_30d"))
    )
    return expand_seg(out) if by is None else out


def listing_price_drop(history: DataFrame, sold_ids: DataFrame | None) -> DataFrame:
    """Per sold id with history: first old price minus last new price.

    ``history`` has ``id, old_price, new_price, change_date`` and optionally
    ``source`` (0 for stored rows, 1 for new events) to order rows of one day.
    History is first cut to ``sold_ids`` (a semi join) when given, then
    aggregated per id.
    """
    h = history if "source" in history.columns else history.withColumn("source", F.lit(0))
    if sold_ids is not None:
        h = h.join(sold_ids.select("id").distinct(), "id", "left_semi")
    order = F.struct("change_date", "source", "old_price", "new_price")
    agg = h.groupBy("id").agg(
        F.min_by(F.col("old_price").cast("double"), order).alias("start_price"),
        F.max_by(F.col("new_price").cast("double"), order).alias("end_price"),
        F.count(F.lit(1)).alias("price_changes"),
    )
    ok = F.col("start_price").isNotNull() & F.col("end_price").isNotNull() & (F.col("start_price") != 0)
    drop = F.col("start_price") - F.col("end_price")
    return agg.select(
        "id",
        "start_price",
        "end_price",
        F.when(ok, drop).alias("price_drop_abs"),
        F.when(ok, drop / F.col("start_price") * 100).alias("price_drop_pct"),
        "price_changes",
    )


def segment_price_drop(prepared: DataFrame, drops: DataFrame) -> DataFrame:
    """Means of the drop measures over sold listings that have history."""
    matched = prepared.where(_sold()).join(drops, "id", "inner")
    agg = with_seg(matched).groupBy("seg").agg(
        F.avg("price_drop_abs").alias("avg_price_drop_abs"),
        F.avg("price_drop_pct").alias("avg_price_drop_pct"),
        F.avg(F.col("price_changes").cast("double")).alias("avg_price_changes"),
    )
    segs = with_seg(prepared).select("seg").distinct()
    return expand_seg(segs.join(agg, "seg", "left"))


def price_cut_effect(prepared: DataFrame, history: DataFrame) -> DataFrame:
    """Per segment: days to sale of listings cut in price against uncut ones.

    Among the segment's sold listings, a listing counts as *cut* when its price
    history holds a cut (new price below old) dated on or before its sale.
    ``days_saved`` is the mean days on market of uncut sales minus that of cut
    sales: positive when cut listings sold faster, NULL when either group is
    empty. Cuts are reduced to one row per id before they meet the listings,
    and the segment step is a partial aggregate, so neither a busy listing nor
    a large segment is ever gathered in one task.
    """
    first_cut = (
        history.where(F.col("new_price") < F.col("old_price"))
        .groupBy("id")
        .agg(F.min("change_date").alias("_first_cut"))
    )
    sold = prepared.where(_sold()).join(first_cut, "id", "left")
    cut = F.coalesce(F.col("_first_cut") <= F.col("date_sold_valid"), F.lit(False))
    days = F.col("days_on_market").cast("double")
    agg = with_seg(sold).groupBy("seg").agg(
        F.count_if(cut).alias("sold_cut"),
        F.count_if(~cut).alias("sold_uncut"),
        F.avg(F.when(cut, days)).alias("avg_days_cut"),
        F.avg(F.when(~cut, days)).alias("avg_days_uncut"),
    )
    return expand_seg(agg).withColumn("days_saved", F.col("avg_days_uncut") - F.col("avg_days_cut"))


def region_price_index(prepared: DataFrame) -> DataFrame:
    """Per region and segment: mean asking price against the segment's national mean.

    ``price_index`` is the regional mean price as a percentage of the national
    mean of the same segment (all prepared listings, sold or not); below 100
    the same car is cheaper in that region. Both means are partial aggregates,
    joined on the segment key.
    """
    national = with_seg(prepared).groupBy("seg").agg(F.avg("price").alias("national_mean_price"))
    regional = with_seg(prepared).groupBy("locality", "seg").agg(
        F.count(F.lit(1)).cast("long").alias("listings"),
        F.avg("price").alias("regional_mean_price"),
    )
    j = regional.join(national, "seg").where(F.col("national_mean_price") > 0)
    return j.select(
        "locality",
        *[F.col(f"seg.{c}").alias(c) for c in SEG],
        "listings",
        "regional_mean_price",
        "national_mean_price",
        (F.col("regional_mean_price") / F.col("national_mean_price") * 100).alias("price_index"),
    )


# Days-on-sale bands of active stock, by inclusive upper bound in days; older is "over_90d".
STOCK_AGE_BANDS: tuple[tuple[int, str], ...] = ((7, "to_7d"), (30, "8_30d"), (90, "31_90d"))


def stock_age_profile(prepared: DataFrame) -> DataFrame:
    """Per segment: active listings by how long they have been for sale.

    Counts per band of ``days_on_sale_now`` (see :data:`STOCK_AGE_BANDS`),
    the mean days on sale, and ``stale_share``, the share of active listings
    on sale for more than 90 days. One partial aggregate per segment.
    """
    age = F.col("days_on_sale_now")
    bands = []
    lower = None
    for upper, name in STOCK_AGE_BANDS:
        cond = age <= upper if lower is None else (age > lower) & (age <= upper)
        bands.append(F.count_if(cond).cast("long").alias(f"age_{name}"))
        lower = upper
    agg = with_seg(prepared.where(~_sold())).groupBy("seg").agg(
        F.count(F.lit(1)).cast("long").alias("active"),
        *bands,
        F.count_if(age > lower).cast("long").alias("age_over_90d"),
        F.avg(age.cast("double")).alias("avg_days_on_sale"),
    )
    return expand_seg(agg).withColumn("stale_share", F.col("age_over_90d") / F.col("active"))


def cheap_tier_metrics(tiered: DataFrame) -> DataFrame:
    t1 = F.col("price_tier") == 1
    agg = with_seg(tiered).groupBy("seg").agg(
        F.count_if(t1).alias("total_in_cat1"),
        F.count_if(t1 & _sold()).alias("sold_in_cat1_detail"),
        F.coalesce(F.avg(F.when(t1 & _sold(), F.col("days_on_market").cast("double"))), F.lit(0.0)).alias(
            "avg_days_in_cat1"
        ),
    )
    return expand_seg(agg)


def max_buy_price(stats: DataFrame, sales: DataFrame, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    j = with_seg(stats).join(with_seg(sales).select("seg", "sold_in_cat1", "sold_in_cat2", "sold_in_cat3"), "seg", "left")
    s = [F.coalesce(F.col(f"sold_in_cat{i}"), F.lit(0)) for i in (1, 2, 3)]
    out = j.select(
        "seg",
        max_buy_price_expr(
            *s, F.col("min_price"), F.col("max_price"), F.col("cat1_limit"), F.col("cat2_limit"), settings=settings
        ).alias("max_buy_price"),
    )
    return expand_seg(out)


def segment_risk(sales: DataFrame, cheap: DataFrame) -> DataFrame:
    j = with_seg(sales).select("seg", "percent_sold_in_cat1").join(
        with_seg(cheap).select("seg", "avg_days_in_cat1"), "seg", "full_outer"
    )
    return expand_seg(j.select("seg", *risk_columns(F.col("percent_sold_in_cat1"), F.col("avg_days_in_cat1"))))


def merge_segment_metrics(stats: DataFrame, *metrics: DataFrame) -> DataFrame:
    """Left-join metric tables onto the segment list.

    An empty metric table contributes NULL columns, the same as skipping it,
    so no table is inspected ahead of the join.
    """
    base = with_seg(stats)
    seen = set(base.columns)
    for m in metrics:
        mm = with_seg(m)
        cols = [c for c in mm.columns if c not in seen]
        base = base.join(mm.select("seg", *cols), "seg", "left")
        seen.update(cols)
    return expand_seg(base.drop(*[c for c in SEG if c in base.columns]))


ZERO_FILLED = (
    "recommended_price",
    "total_sold",
    "sold_in_cat1",
    "sold_in_cat2",
    "sold_in_cat3",
    "percent_sold_in_cat1",
    "percent_sold_in_cat2",
    "percent_sold_in_cat3",
    "total_count_30d",
    "sold_30d",
    "active_30d",
    "total_in_cat1",
    "sold_in_cat1_detail",
    "avg_days_in_cat1",
)
INTEGER_METRICS = (
    "total_sold",
    "sold_in_cat1",
    "sold_in_cat2",
    "sold_in_cat3",
    "total_count_30d",
    "sold_30d",
    "active_30d",
    "total_in_cat1",
    "sold_in_cat1_detail",
)


def fill_metric_defaults(df: DataFrame) -> DataFrame:
    """Zero-fill counts and prices; the seven averages stay NULL when undefined."""
    out = df
    for c in ZERO_FILLED:
        if c in out.columns:
            filled = F.coalesce(F.col(c), F.lit(0))
            out = out.withColumn(c, filled.cast("long") if c in INTEGER_METRICS else filled.cast("double"))
        else:
            out = out.withColumn(c, F.lit(0).cast("long" if c in INTEGER_METRICS else "double"))
    return out


REPORT_COLUMNS = (
    *SEG,
    "min_price",
    "avg_price",
    "max_price",
    "total_count",
    "cat1_limit",
    "cat2_limit",
    "sold_in_cat1",
    "sold_in_cat2",
    "sold_in_cat3",
    "percent_sold_in_cat1",
    "percent_sold_in_cat2",
    "percent_sold_in_cat3",
    "total_sold",
    "avg_mileage",
    "avg_days_on_market",
    "avg_days_on_sale_now",
    "recommended_price",
    "total_count_30d",
    "sold_30d",
    "active_30d",
    "sell_ratio_30d",
    "avg_price_drop_abs",
    "avg_price_drop_pct",
    "avg_price_changes",
    "max_buy_price",
    "total_in_cat1",
    "sold_in_cat1_detail",
    "avg_days_in_cat1",
    "risk_percent",
    "risk_score",
    "low_risk_flag",
    "risk_level",
    "snapshot_date",
)


def finish_report(merged: DataFrame, as_of: dt.date | None, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Zero-fill, then max buy price and risk on the filled values, stamped ``as_of``.

    With ``as_of`` None the rows keep the ``snapshot_date`` column they carry.
    """
    filled = fill_metric_defaults(merged)
    scored = filled.withColumn(
        "max_buy_price",
        max_buy_price_expr(
            F.col("sold_in_cat1"), F.col("sold_in_cat2"), F.col("sold_in_cat3"),
            F.col("min_price"), F.col("max_price"), F.col("cat1_limit"), F.col("cat2_limit"),
            settings=settings,
        ),
    )
    scored = scored.select("*", *risk_columns(F.col("percent_sold_in_cat1"), F.col("avg_days_in_cat1")))
    if as_of is not None:
        scored = scored.withColumn("snapshot_date", F.lit(as_of).cast("date"))
    return scored.select(*REPORT_COLUMNS)


# ------------------------------------------------------------ fused report


def _price_cells(
    prepared: DataFrame, drops: DataFrame | None, run_date: dt.date | None, settings: MarketSettings, by: list[str]
) -> DataFrame:
    """Prepared rows reduced to additive sums per (segment, price) cell.

    ``by`` are extra leading keys (such as a report date); with them, drops are
    matched on ``id`` and those keys, and the cohort flag ``in_cohort`` must be
    a column of the prepared rows.
    """
    p = prepared
    if drops is not None:
        p = p.join(drops.select("id", *by, "price_drop_abs", "price_drop_pct", "price_changes"), ["id", *by], "left")
    else:
        p = p.select("*", *[F.lit(None).cast("double").alias(c) for c in ("price_drop_abs", "price_drop_pct", "price_changes")])
    sold = _sold()
    has_drop = sold & F.col("price_changes").isNotNull()
    cohort = F.col("in_cohort") if "in_cohort" in p.columns else _cohort(run_date, settings)
    dom = F.col("days_on_market").cast("double")
    return with_seg(p).groupBy(*by, "seg", F.col("price").cast("double").alias("price")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(sold).alias("n_sold"),
        F.sum(F.when(sold, dom)).alias("sum_dom_sold"),
        F.sum(F.col("mileage").cast("double")).alias("sum_mileage"),
        F.count(F.col("mileage")).alias("n_mileage"),
        F.sum(dom).alias("sum_dom"),
        F.count(dom).alias("n_dom"),
        F.sum(F.col("days_on_sale_now").cast("double")).alias("sum_dsn"),
        F.count(F.col("days_on_sale_now")).alias("n_dsn"),
        F.count_if(cohort).alias("n_cohort"),
        F.count_if(cohort & sold).alias("n_cohort_sold"),
        F.sum(F.when(has_drop, F.col("price_drop_abs"))).alias("sum_drop_abs"),
        F.count(F.when(has_drop, F.col("price_drop_abs"))).alias("n_drop_abs"),
        F.sum(F.when(has_drop, F.col("price_drop_pct"))).alias("sum_drop_pct"),
        F.count(F.when(has_drop, F.col("price_drop_pct"))).alias("n_drop_pct"),
        F.sum(F.when(has_drop, F.col("price_changes").cast("double"))).alias("sum_changes"),
        F.count_if(has_drop).alias("n_changes"),
    )


def segment_metrics(
    prepared: DataFrame,
    drops: DataFrame | None,
    run_date: dt.date | None,
    settings: MarketSettings = DEFAULT_SETTINGS,
    by: list[str] | None = None,
) -> DataFrame:
    """All report metrics per segment, before zero-filling and scores.

    Plan: one shuffle to ``(segment, price)`` cells with map-side partial
    sums, one shuffle to segments for the min/max window, then the final
    aggregate reuses that partitioning.
    """
    by = list(by or [])
    cells = _price_cells(prepared, drops, run_date, settings, by)
    w = Window.partitionBy(*by, "seg")
    mn = F.min("price").over(w)
    mx = F.max("price").over(w)
    c1, c2 = tier_limits(mn, mx)
    tiered = cells.withColumn("cat1_limit", c1).withColumn("cat2_limit", c2).withColumn(
        "tier", tier_of(F.col("price"), F.col("cat1_limit"), F.col("cat2_limit"))
    )
    t = F.col("tier")

    def sum_if(cond: Column, value: Column) -> Column:
        return F.sum(F.when(cond, value).otherwise(F.lit(0)))

    sold_price = F.col("price") * F.col("n_sold")
    agg = tiered.groupBy(*by, "seg").agg(
        F.min("price").alias("min_price"),
        (F.sum(F.col("price") * F.col("n")) / F.sum("n")).alias("avg_price"),
        F.max("price").alias("max_price"),
        F.sum("n").cast("long").alias("total_count"),
        F.first("cat1_limit").alias("cat1_limit"),
        F.first("cat2_limit").alias("cat2_limit"),
        sum_if(t == 1, F.col("n_sold")).cast("long").alias("sold_in_cat1"),
        sum_if(t == 2, F.col("n_sold")).cast("long").alias("sold_in_cat2"),
        sum_if(t == 3, F.col("n_sold")).cast("long").alias("sold_in_cat3"),
        F.sum("n_sold").cast("long").alias("total_sold"),
        _ratio(F.sum("sum_mileage"), F.sum("n_mileage")).alias("avg_mileage"),
        _ratio(F.sum("sum_dom"), F.sum("n_dom")).alias("avg_days_on_market"),
        _ratio(F.sum("sum_dsn"), F.sum("n_dsn")).alias("avg_days_on_sale_now"),
        _ratio(sum_if(t == 1, sold_price), sum_if(t == 1, F.col("n_sold"))).alias("_m1"),
        _ratio(sum_if(t == 2, sold_price), sum_if(t == 2, F.col("n_sold"))).alias("_m2"),
        F.sum("n_cohort").cast("long").alias("total_count_30d"),
        F.sum("n_cohort_sold").cast("long").alias("sold_30d"),
        _ratio(F.sum("sum_drop_abs"), F.sum("n_drop_abs")).alias("avg_price_drop_abs"),
        _ratio(F.sum("sum_drop_pct"), F.sum("n_drop_pct")).alias("avg_price_drop_pct"),
        _ratio(F.sum("sum_changes"), F.sum("n_changes")).alias("avg_price_changes"),
        sum_if(t == 1, F.col("n")).cast("long").alias("total_in_cat1"),
        F.coalesce(
            _ratio(sum_if(t == 1, F.col("sum_dom_sold")), sum_if(t == 1, F.col("n_sold"))), F.lit(0.0)
        ).alias("avg_days_in_cat1"),
    )
    out = (
        _with_percents(agg)
        .withColumn("sold_in_cat1_detail", F.col("sold_in_cat1"))
        .withColumn("active_30d", F.col("total_count_30d") - F.col("sold_30d"))
        .withColumn("sell_ratio_30d", _ratio(F.col("sold_30d"), F.col("total_count_30d")))
        .withColumn(
            "recommended_price",
            recommended_price_expr(F.col("sold_in_cat1"), F.col("sold_in_cat2"), F.col("_m1"), F.col("_m2"), settings),
        )
        .drop("_m1", "_m2")
    )
    return expand_seg(out)


def segment_report(
    prepared: DataFrame,
    drops: DataFrame | None,
    run_date: dt.date,
    settings: MarketSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The 39-column report, one row per segment, stamped with the as-of date."""
    return finish_report(segment_metrics(prepared, drops, run_date, settings), as_of_date(run_date), settings)


# ------------------------------------------------------------ tier variants


def tier_quantile_fallback(prepared: DataFrame, limits: DataFrame) -> DataFrame:
    """Tier rows against given limits, or global 0.33/0.66 price quantiles
    where the segment has none.

    The quantiles are exact (``percentile`` interpolates linearly between order
    statistics); they form one row, broadcast to every task.
    """
    q = prepared.agg(F.percentile(F.col("price").cast("double"), F.array(F.lit(0.33), F.lit(0.66))).alias("_q"))
    q = q.select(F.col("_q")[0].alias("_q33"), F.col("_q")[1].alias("_q66"))
    lim = with_seg(limits).select(
        "seg", F.col("cat1_limit").cast("double").alias("_c1"), F.col("cat2_limit").cast("double").alias("_c2")
    )
    j = with_seg(prepared).join(lim, "seg", "left").crossJoin(F.broadcast(q))
    fell_back = F.col("_c1").isNull() | F.col("_c2").isNull()
    c1 = F.when(fell_back, F.col("_q33")).otherwise(F.col("_c1"))
    c2 = F.when(fell_back, F.col("_q66")).otherwise(F.col("_c2"))
    return j.select(
        "id",
        c1.alias("cat1_limit"),
        c2.alias("cat2_limit"),
        fell_back.alias("fell_back"),
        tier_of(F.col("price").cast("double"), c1, c2).alias("price_tier"),
    )


def approx_segment_price_quantiles(prepared: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th price percentiles per segment.

    ``percentile_approx`` keeps a bounded-size sketch per group with partial
    aggregation, so a huge segment never sorts in one task; the rank error is
    at most ``1 / accuracy`` of the segment's row count.
    """
    qs = F.percentile_approx(F.col("price").cast("double"), [0.1, 0.5, 0.9], accuracy)
    agg = with_seg(prepared).groupBy("seg").agg(F.count(F.lit(1)).alias("rows"), qs.alias("_q"))
    return expand_seg(
        agg.select(
            "seg",
            "rows",
            F.col("_q")[0].alias("p10"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
    )


def merged_metric_tables(
    prepared: DataFrame, drops: DataFrame, run_date: dt.date, settings: MarketSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The segment table assembled from the separate metric jobs."""
    stats = segment_price_stats(prepared)
    tiered = assign_price_tier(prepared, stats)
    return merge_segment_metrics(
        stats,
        tier_sales(tiered),
        segment_total_sold(prepared),
        segment_base_metrics(prepared),
        recommended_price(tiered, settings),
        liquidity_30d(prepared, run_date, settings),
        segment_price_drop(prepared, drops),
        cheap_tier_metrics(tiered),
    )


def union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)
