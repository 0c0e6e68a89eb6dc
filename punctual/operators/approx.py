"""Approximate per-group statistics from mergeable sketches.

`percentile_approx` and `approx_count_distinct` build a sketch per group in
every task and merge sketches after the shuffle, so a hot group costs one
sketch per task rather than all its rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantiles(
    rows: DataFrame,
    by: Sequence[str],
    measure: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact non-null count `n` and approximate quantiles of `measure` per
    group; each quantile is a value of the group whose rank error is at
    most 1/accuracy of the group size.  Groups without values are
    omitted."""
    values = rows.where(F.col(measure).isNotNull())
    agg = values.groupBy(*by).agg(
        F.count(measure).alias("n"),
        F.percentile_approx(measure, list(probabilities), accuracy).alias("_q"),
    )
    return agg.select(*by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def distinct_count(
    rows: DataFrame, by: Sequence[str], value: Column, name: str, relative_error: float = 0.01
) -> DataFrame:
    """Approximate number of distinct non-null `value`s per group (HyperLogLog++
    with the given relative standard error); groups without values are
    omitted."""
    return (
        rows.select(*by, value.alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*by)
        .agg(F.approx_count_distinct("_v", relative_error).alias(name))
    )
