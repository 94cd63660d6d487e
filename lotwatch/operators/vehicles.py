"""Vehicles behind listings, recognized by their identification number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from lotwatch.functions.coerce import lenient_number
from lotwatch.functions.json_fields import json_integer_field
from lotwatch.settings import PLACEHOLDER_MILEAGES


def clean_vin(vin: Column | str) -> Column:
    """A vehicle number as it should be written, or NULL if it cannot be one.

    Letters and digits only, in upper case. A number has 17 of them, none an I, O
    or Q, and doesn't repeat a single character.
    """
    text = F.upper(F.regexp_replace(vin, "[^A-Za-z0-9]", ""))
    return F.when(text.rlike("^[A-HJ-NPR-Z0-9]{17}$") & ~text.rlike("^(.)\\1*$"), text)


def listing_offers(lifecycle: DataFrame) -> DataFrame:
    """One row per listing id of a stored lifecycle, whose values may be text.

    Earliest ``date_added``; latest ``date_sold``, NULL while any row is active;
    lowest known ``price``, ``mileage``, ``premise_id`` and ``custom_id``.
    """
    types = {f.name: f.dataType for f in lifecycle.schema.fields}
    mileage = lenient_number("tachometer", types["tachometer"])
    rows = lifecycle.select(
        "id", "date_added", "date_sold", "custom_id",
        lenient_number("price", types["price"]).alias("price"),
        F.when(~mileage.isin(*PLACEHOLDER_MILEAGES), mileage).alias("mileage"),
        json_integer_field("premise_data", "id").alias("premise_id"),
    )
    return rows.groupBy("id").agg(
        F.min("date_added").alias("date_added"),
        F.when(F.bool_and(F.col("date_sold").isNotNull()), F.max("date_sold")).alias("date_sold"),
        *(F.min(c).alias(c) for c in ("price", "mileage", "premise_id", "custom_id")),
    )


def vehicle_resale_history(offers: DataFrame, vins: DataFrame) -> DataFrame:
    """Each vehicle's offers after its first, compared with the offer before.

    ``offers`` has one row per id (:func:`listing_offers`), ``vins`` the numbers
    given for them. Listings without a usable number are left out. A negative gap
    means that both offers overlapped; a lower mileage than before, a rollback.
    """
    known = vins.select("id", clean_vin("vin").alias("vin")).where(F.col("vin").isNotNull())
    in_order = Window.partitionBy("vin").orderBy("date_added", "id")
    before = [F.lag(c).over(in_order).alias(f"previous_{c}") for c in ("id", "premise_id", "date_sold", "price", "mileage")]
    rows = offers.join(known, "id").select("*", F.row_number().over(in_order).alias("offer"), *before).where(F.col("offer") > 1)
    change = F.col("mileage") - F.col("previous_mileage")
    return rows.select(
        "vin", "offer", "previous_id", "id", "previous_premise_id", "premise_id", "date_added",
        F.datediff("date_added", "previous_date_sold").alias("gap_days"),
        (F.col("price") - F.col("previous_price")).alias("price_change"),
        change.alias("mileage_change"),
        (change < 0).alias("mileage_rollback"),
    )
