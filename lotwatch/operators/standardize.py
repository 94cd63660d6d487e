"""Lifecycle rows to the flat listings table: renamed, JSON and title attributes.

One projection, no shuffle: twelve columns are copied or renamed, eight come
from JSON (each JSON column parsed once) and three from the title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwatch.functions.coerce import lenient_bool, lenient_number
from lotwatch.functions.json_fields import json_attribute_columns
from lotwatch.functions.titles import engine_size, equipment, power
from lotwatch.settings import JSON_ATTRIBUTES

LISTINGS_COLUMNS = (
    "id",
    "internal_id",
    "additional_model_name",
    "custom_id",
    "deal_type",
    "manuf_date",
    "cebia",
    "name",
    "price",
    "mileage",
    "category",
    "fuel",
    "gearbox",
    "locality",
    "manufacturer",
    "model",
    "body",
    "equipment",
    "motor",
    "power",
    "seller",
    "date_added",
    "date_sold",
)


def _optional(df: DataFrame, name: str, dtype: str = "string"):
    if name in df.columns:
        return F.col(name).cast(dtype)
    return F.lit(None).cast(dtype)


def json_attributes(lifecycle: DataFrame) -> DataFrame:
    """internal_id plus the eight JSON attributes of every lifecycle row."""
    return lifecycle.select("internal_id", *json_attribute_columns(lifecycle.columns))


def title_attributes(lifecycle: DataFrame) -> DataFrame:
    t = F.col("name")
    return lifecycle.select(
        "internal_id",
        engine_size(t).alias("motor"),
        power(t).alias("power"),
        equipment(t).alias("equipment"),
    )


def standardize_listings(lifecycle: DataFrame) -> DataFrame:
    """The 23-column listings table; no row is dropped.

    Absent optional source columns give NULL. ``price`` and ``mileage`` are
    doubles of the stored numbers, whether those are typed or text.
    """
    types = {f.name: f.dataType for f in lifecycle.schema.fields}
    json_exprs = json_attribute_columns(lifecycle.columns)
    by_name = dict(zip([name for name, _, _ in JSON_ATTRIBUTES], json_exprs))
    cebia = (
        lenient_bool("is_cebia_smart_code_url_verified", types.get("is_cebia_smart_code_url_verified"))
        if "is_cebia_smart_code_url_verified" in lifecycle.columns
        else F.lit(None).cast("boolean")
    )
    mileage = (
        lenient_number("tachometer", types.get("tachometer"))
        if "tachometer" in lifecycle.columns
        else F.lit(None).cast("double")
    )
    return lifecycle.select(
        F.col("id").cast("long").alias("id"),
        F.col("internal_id").cast("long").alias("internal_id"),
        _optional(lifecycle, "additional_model_name").alias("additional_model_name"),
        _optional(lifecycle, "custom_id").alias("custom_id"),
        _optional(lifecycle, "deal_type").alias("deal_type"),
        _optional(lifecycle, "manufacturing_date").alias("manuf_date"),
        cebia.alias("cebia"),
        F.col("name").cast("string").alias("name"),
        lenient_number("price", types.get("price")).alias("price"),
        mileage.alias("mileage"),
        by_name["category"],
        by_name["fuel"],
        by_name["gearbox"],
        by_name["locality"],
        by_name["manufacturer"],
        by_name["model"],
        by_name["body"],
        equipment("name").alias("equipment"),
        engine_size("name").alias("motor"),
        power("name").cast(T.IntegerType()).alias("power"),
        by_name["seller"],
        F.col("date_added").cast("date").alias("date_added"),
        F.col("date_sold").cast("date").alias("date_sold"),
    )
