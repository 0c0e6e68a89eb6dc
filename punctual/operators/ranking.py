"""Orderings, top-k and key collapse over aggregated results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending(*cols: str) -> list[Column]:
    """Ascending order with nulls last, column by column."""
    return [F.asc_nulls_last(c) for c in cols]


def delay_order(*entity: str, measure: str = "avg_delay") -> list[Column]:
    """Most punctual first: the mean ascending with nulls last, ties broken by
    the entity columns ascending, nulls last."""
    return [F.asc_nulls_last(measure), *ascending(*entity)]


def traffic_order(*entity: str, measure: str = "flights") -> list[Column]:
    """Busiest first: the count descending, ties broken by the entity
    columns ascending, nulls last."""
    return [F.desc(measure), *ascending(*entity)]


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows in `order_by` order with their 1-based rank.

    `orderBy().limit()` plans a TakeOrderedAndProject: every task keeps its own
    best k rows and only those reach the final merge, so the whole input is
    never gathered in one place.  The rank is then numbered over at most k
    rows."""
    head = df.orderBy(*order_by).limit(k)
    numbered = head.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
    return numbered.select(rank, *[c for c in df.columns]).orderBy(rank)


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    k: int | None,
    rank: str = "rank",
) -> DataFrame:
    """Within each group the first k rows in `order_by` order, with their
    1-based rank inside the group; `k=None` ranks every row.

    A `row_number() <= k` filter lets Spark plan a WindowGroupLimit that
    trims each group to k rows before the shuffle as well as after it."""
    w = Window.partitionBy(*by).orderBy(*order_by)
    ranked = df.withColumn(rank, F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col(rank) <= k)
    return ranked


def collapse_to_key(df: DataFrame, key: Sequence[str], keep: str) -> DataFrame:
    """One row per key value, null equal to null, keeping the smallest value
    of `keep` (null only when every candidate is null).

    This is how a store keyed on `key` resolves rows that share a key; it is
    a plain aggregation, so partial `min` runs map-side."""
    return df.groupBy(*key).agg(F.min(keep).alias(keep))
