"""Listings to *prepared rows*: the typed, de-duplicated, in-scope listings that
every segment metric is computed from.

Order matters and is fixed: coerce types, keep the latest row per id, filter
to the market scope, restrict to what was known on the as-of date, add
durations, then mileage bands. De-duplication runs before the scope filter, so
a later out-of-scope row hides an earlier in-scope one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.coerce import lenient_bool, lenient_date, lenient_long, lenient_number
from lotwatch.settings import (
    DEFAULT_SETTINGS,
    MILEAGE_BANDS,
    MILEAGE_TOP_BAND,
    MILEAGE_UNKNOWN_BAND,
    MarketSettings,
    as_of_date,
)


def coerce_types(df: DataFrame) -> DataFrame:
    """Typed view of stored text state; unparseable values become NULL.

    Price and mileage are numbers, ``cebia`` a boolean, ``manuf_date`` a date
    and ``model_year`` its year. Columns that are absent are skipped; values
    already typed pass through.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df
    if "id" in types:
        out = out.withColumn("id", lenient_long("id", types["id"]))
    if "internal_id" in types:
        out = out.withColumn("internal_id", lenient_long("internal_id", types["internal_id"]))
    if "price" in types:
        out = out.withColumn("price", lenient_number("price", types["price"]))
    mileage_src = "mileage" if "mileage" in types else ("tachometer" if "tachometer" in types else None)
    if mileage_src:
        out = out.withColumn("mileage", lenient_number(mileage_src, types[mileage_src]))
    if "power" in types:
        out = out.withColumn("power", lenient_long("power", types["power"]).cast("int"))
    cebia_src = "cebia" if "cebia" in types else (
        "is_cebia_smart_code_url_verified" if "is_cebia_smart_code_url_verified" in types else None
    )
    if cebia_src:
        out = out.withColumn("cebia", lenient_bool(cebia_src, types[cebia_src]))
    date_src = "manuf_date" if "manuf_date" in types else (
        "manufacturing_date" if "manufacturing_date" in types else None
    )
    if date_src:
        out = out.withColumn("manuf_date", lenient_date(date_src, types[date_src]))
        year = F.year("manuf_date").cast("int")
        if "model_year" in types:
            year = F.coalesce(lenient_long("model_year", types["model_year"]).cast("int"), year)
        out = out.withColumn("model_year", year)
    for c in ("date_added", "date_sold"):
        if c in types:
            out = out.withColumn(c, lenient_date(c, types[c]))
    return out


def dedupe_latest(listings: DataFrame) -> DataFrame:
    """One row per id: the latest ``date_added`` (NULL ranks above every date),
    ties to the highest ``internal_id``.

    Written as a ``max`` over a struct, so it aggregates partially before the
    shuffle and a hot id never lands whole in one task.
    """
    cols = [c for c in listings.columns if c != "id"]
    best = F.max(
        F.struct(
            F.col("date_added").isNull().alias("_undated"),
            F.col("date_added").alias("_added"),
            F.col("internal_id").alias("_key"),
            F.struct(*cols).alias("_row"),
        )
    ).alias("_best")
    picked = listings.groupBy("id").agg(best)
    return picked.select("id", *[F.col(f"_best._row.{c}").alias(c) for c in cols]).select(*listings.columns)


def filter_market_scope(df: DataFrame, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Model year from the manufacture date; keep the price and year ranges."""
    types = {f.name: f.dataType for f in df.schema.fields}
    year = F.year(lenient_date("manuf_date", types.get("manuf_date"))).cast("int")
    if "model_year" in types:
        year = F.coalesce(F.col("model_year").cast("int"), year)
    with_year = df.withColumn("model_year", year)
    return with_year.where(
        F.col("price").between(settings.price_min, settings.price_max)
        & F.col("model_year").between(settings.year_min, settings.year_max)
    )


def as_of_view(df: DataFrame, as_of: dt.date) -> DataFrame:
    """Listings known on ``as_of``; sales after it are hidden."""
    d = F.lit(as_of).cast("date")
    return df.where(F.col("date_added") <= d).withColumn(
        "date_sold_valid", F.when(F.col("date_sold") <= d, F.col("date_sold")).cast("date")
    )


def listing_durations(df: DataFrame, run_date: dt.date) -> DataFrame:
    """Days on market for sold rows; days on sale up to ``run_date`` otherwise."""
    sold = F.col("date_sold_valid").isNotNull()
    return df.withColumn(
        "days_on_market",
        F.when(sold, F.datediff("date_sold_valid", "date_added")).cast("int"),
    ).withColumn(
        "days_on_sale_now",
        F.when(~sold, F.datediff(F.lit(run_date), F.col("date_added"))).cast("int"),
    )


def mileage_band(mileage) -> F.Column:
    m = F.col(mileage) if isinstance(mileage, str) else mileage
    chain = F.when(m.isNull() | F.isnan(m), F.lit(MILEAGE_UNKNOWN_BAND))
    for bound, name in MILEAGE_BANDS:
        chain = chain.when(m < bound, F.lit(name))
    return chain.otherwise(F.lit(MILEAGE_TOP_BAND))


def mileage_bands(df: DataFrame) -> DataFrame:
    return df.withColumn("mileage_band", mileage_band(F.col("mileage").cast("double")))


#: Texts that no report reads; left out before rows are compared, so they are never parsed nor shuffled.
UNREPORTED_COLUMNS = ("name", "additional_model_name", "custom_id", "equipment", "motor", "power")


def prepared_rows(
    listings: DataFrame, run_date: dt.date, settings: MarketSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The full preparation chain over a listings table."""
    return mileage_bands(
        listing_durations(
            as_of_view(filter_market_scope(dedupe_latest(coerce_types(listings.drop(*UNREPORTED_COLUMNS))), settings), as_of_date(run_date)),
            run_date,
        )
    )
