"""Row selection on computed columns.

Catalyst pushes a `where` below the projection that computes the columns it
tests, substituting their definitions; for an expensive definition (a regex
split of a long line, say) that means evaluating it once for the filter and
again for the output.  Filtering inside a generator keeps the computed row
intact: nothing is pushed through a generator's output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def where_computed(df: DataFrame, predicate: Callable[[Column], Column]) -> DataFrame:
    """Rows of `df` for which `predicate(row)` holds, where `row` is a struct
    column of all of `df`'s columns (use `row["name"]`).  Each row's
    columns are computed once."""
    packed = F.filter(F.array(F.struct(*df.columns)), predicate)
    return df.select(F.explode(packed).alias("_row")).select("_row.*")
