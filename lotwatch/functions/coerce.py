"""Lenient casts for text-typed state: bad values become NULL, never errors.

The lifecycle state stores every payload value as text (``'459000.0'``,
``'True'``). These helpers recover typed values per value and work whatever
the session's ANSI setting is, because they only use ``try_`` casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dates as written by the site: YYYY, YYYY-MM, YYYY-MM-DD, or an ISO timestamp.
_DATE_TEXT = r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2}([T ].*)?)?)?$"


def lenient_number(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """Number from text or number; NULL for empty, junk, NaN or infinity.

    Text goes through DECIMAL(38,10) so that '459000.0' parses and 'NaN',
    'Infinity' or '12d' do not.
    """
    c = F.col(col) if isinstance(col, str) else col
    if dtype is not None and isinstance(dtype, T.NumericType):
        value = c.cast("double")
        return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
    return c.cast("string").try_cast(T.DecimalType(38, 10)).cast("double")


def lenient_bool(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """'True' -> true, 'False' -> false, anything else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.BooleanType):
        return c
    return F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))


def lenient_date(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """Date from text: YYYY and YYYY-MM give the first day; a timestamp its date."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return c.cast("date")
    text = c.cast("string")
    return F.when(text.rlike(_DATE_TEXT), text.try_cast("date"))


def lenient_long(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """Whole number from text such as '7' or '7.0'; fractions give NULL."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.IntegralType):
        return c.cast("long")
    d = c.cast("string").try_cast(T.DecimalType(38, 10))
    return F.when(d == F.floor(d), d.try_cast("long"))


def bool_text(col: Column | str) -> Column:
    """Booleans written the way the stored state writes them: 'True'/'False'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c, F.lit("True")).when(~c, F.lit("False"))
