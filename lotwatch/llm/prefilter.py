"""Leaving out rows that cannot match; shared with the listing jobs."""

from __future__ import annotations

from lotwatch.operators.prefilter import bits_for, may_match

__all__ = ["bits_for", "may_match"]
