"""Computing a value once where an expression uses it several times."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, however often ``use`` names it.

    Spark itself repeats a value that is both tested and returned by a condition.
    """
    return F.element_at(F.transform(F.array(value), use), 1)
