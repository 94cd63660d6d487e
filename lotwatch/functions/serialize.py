"""Nested values written as JSON text, for tables that hold only text.

Spark's ``to_json`` keeps non-ASCII characters as they are; with
``ignoreNullFields`` off it writes NULL fields as ``null`` instead of dropping
them, and a NULL value stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}


def nested_to_json(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.to_json(c, JSON_WRITE_OPTIONS)


def serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Replace every struct, map or array column by its JSON text."""
    nested = (T.StructType, T.MapType, T.ArrayType)
    return df.select(
        *[
            nested_to_json(f.name).alias(f.name)
            if isinstance(f.dataType, nested)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
