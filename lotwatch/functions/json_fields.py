"""Strict reading of top-level keys from JSON text columns.

A value counts only when the whole text is one strict JSON object (double
quotes, optional surrounding white space) holding the key. Truncated,
single-quoted, array, ``null`` and ``{}`` values give NULL. Everything runs as
Spark's native ``from_json``; a column is parsed once for all its keys.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwatch.functions.bound import bound
from lotwatch.settings import JSON_ATTRIBUTES

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "mode": "PERMISSIVE",
}


def _trimmed(col: Column) -> Column:
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def _in_braces(trimmed: Column) -> Column:
    return trimmed.startswith("{") & trimmed.endswith("}")


def looks_like_object(col: Column) -> Column:
    """True when the trimmed text starts with '{' and ends with '}'."""
    return bound(_trimmed(col), _in_braces)


def _only_value(text: Column, kind: T.DataType) -> Column:
    """The single JSON value that a text holds; NULL with anything after it.

    Spark's parser stops at the end of a value. As an element of an array, the
    value must be followed by the closing bracket.
    """
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(kind), STRICT_JSON_OPTIONS)
    return bound(values, lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0))))


def json_object(col: Column | str, keys: dict[str, T.DataType]) -> Column:
    """Parse ``col`` as a strict JSON object holding ``keys``; NULL otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    schema = T.StructType([T.StructField(k, t) for k, t in keys.items()])
    return bound(_trimmed(c), lambda text: F.when(_in_braces(text), _only_value(text, schema)))


def json_text_field(col: Column | str, key: str) -> Column:
    """One top-level key of a JSON column as text."""
    return json_object(col, {key: T.StringType()}).getField(key)


def json_integer_field(col: Column | str, key: str) -> Column:
    """One top-level key holding a JSON integer, as bigint."""
    return json_object(col, {key: T.LongType()}).getField(key)


def is_malformed_object(col: Column | str) -> Column:
    """A non-NULL value that, once trimmed, is not a JSON object."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = _only_value(_trimmed(c), T.MapType(T.StringType(), T.StringType()))
    return c.isNotNull() & (~looks_like_object(c) | parsed.isNull())


def json_attribute_columns(
    available: Iterable[str], attributes=JSON_ATTRIBUTES
) -> list[Column]:
    """The listing attributes read from JSON, each source column parsed once.

    A source column that is absent from ``available`` yields NULL attributes.
    """
    available = set(available)
    keys_by_source: dict[str, dict[str, T.DataType]] = {}
    for _, source, key in attributes:
        keys_by_source.setdefault(source, {})[key] = T.StringType()
    parsed = {
        source: json_object(source, keys)
        for source, keys in keys_by_source.items()
        if source in available
    }
    out = []
    for name, source, key in attributes:
        if source in parsed:
            out.append(parsed[source].getField(key).alias(name))
        else:
            out.append(F.lit(None).cast("string").alias(name))
    return out
