"""Writing intermediate tables to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotwatch.sources.storage import ScratchTables, materialize

__all__ = ["ScratchTables", "materialize", "unused_name"]


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
