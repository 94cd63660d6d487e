"""Attributes parsed from free-text listing titles, as native Spark expressions.

Titles look like ``"Octavia 2.0 TDI 110kW, ČR, 1.maj, navi"``: make, model,
engine and power, then comma-separated equipment. Every parser is a chain of
``regexp_extract`` / ``regexp_replace`` so it stays inside whole-stage codegen.
Patterns carry ``(?iU)``: case-insensitive with Unicode classes and word
boundaries, which matters for Czech text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwatch.functions.bound import bound
from lotwatch.settings import (
    ENGINE_SIZE_MAX,
    ENGINE_SIZE_PATTERNS,
    EQUIPMENT_STOP_TERMS,
    POWER_UNITS,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def engine_size(title: Column | str) -> Column:
    """Displacement text: the first pattern whose first match is at most 10.

    Each pattern contributes only its first match; a comma becomes a dot.
    """
    t = _col(title)
    candidates = []
    for pattern in ENGINE_SIZE_PATTERNS:
        hit = F.regexp_extract(t, "(?iU)" + pattern, 1)
        number = F.translate(hit, ",", ".")
        candidates.append(bound(number, lambda n: F.when((n != "") & (n.try_cast("double") <= F.lit(ENGINE_SIZE_MAX)), n)))
    return F.coalesce(*candidates)


def power(title: Column | str) -> Column:
    """Power figure by unit order kW, hp, PS, kV; no unit conversion."""
    t = _col(title)
    candidates = []
    for unit in POWER_UNITS:
        hit = F.regexp_extract(t, r"(?iU)([0-9]{2,4})\s*" + unit, 1)
        candidates.append(bound(hit, lambda h: F.when(h != "", h.try_cast("int"))))
    return F.coalesce(*candidates)


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def equipment(title: Column | str) -> Column:
    """Equipment after the first comma, stock terms removed, separators collapsed."""
    t = _col(title)
    parts = F.split(t, ",", -1)
    tail = F.array_join(
        F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(1))), _strip),
        ", ",
    )
    text = tail
    for term in EQUIPMENT_STOP_TERMS:
        text = F.regexp_replace(text, "(?iU)" + term, "")
    text = _strip(F.regexp_replace(text, "[ ,]+", " "))
    return F.when(t.isNotNull() & (F.size(parts) > 1), bound(text, lambda found: F.nullif(found, F.lit(""))))
