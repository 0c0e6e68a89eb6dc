"""Row populations and airport-list filters as Column predicates.

They are plain comparisons, so Catalyst pushes them into the Parquet scan
(`PushedFilters`) and prunes row groups by their statistics.  A null flag or
code never satisfies a predicate, which drops the row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_cancelled() -> Column:
    """Flights that were not cancelled; diverted ones included."""
    return F.col("cancelled") == F.lit(0.0)


def completed() -> Column:
    """Flights that were neither cancelled nor diverted."""
    return (F.col("cancelled") == F.lit(0.0)) & (F.col("diverted") == F.lit(0.0))


def from_airports(origins: Iterable[str], column: str = "origin") -> Column:
    """Origin is one of the listed codes, compared exactly as stored."""
    return F.col(column).isin(list(origins))


def between_airports(origins: Iterable[str], dests: Iterable[str]) -> Column:
    """Origin in one list and, independently, destination in the other, so
    every pairing of the two lists qualifies."""
    return F.col("origin").isin(list(origins)) & F.col("dest").isin(list(dests))
