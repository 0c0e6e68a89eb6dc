"""Exact deduplication that a frequent text cannot slow down.

A Misra-Gries summary (Spark's `approx_top_k`, a mergeable frequent-items
sketch) names the digests that may hold a large share of the rows.  Their
exact counts and surviving rows are aggregated map-side, and the few winners
are broadcast, so copies of a frequent text are marked without a shuffle.
Every other digest is rare and goes through an ordinary shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.llm.tables import small_side, stored

# A digest that occurs in more than one of FREQUENT_DIGESTS rows is certain to
# be among the sketch's answers, which also bounds what is broadcast.
FREQUENT_DIGESTS = 1000
TRACKED_DIGESTS = 16384


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `documents`: `doc_id`, `keep_id` (the largest id
    among equal texts), `group_size`, `kept` and `text_sha256`.

    Texts are compared unchanged; a null text counts as empty.  Null ids sort
    lowest.  Rows that repeat an id and its text share one decision, so each
    of them is kept where that id is."""
    digests = stored(
        documents.select(
            F.col(id_col).alias("doc_id"),
            F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256).alias("text_sha256"),
        ),
        "text-digests",
    )
    frequent = digests.agg(
        F.expr(f"approx_top_k(text_sha256, {FREQUENT_DIGESTS}, {TRACKED_DIGESTS})").alias("top")
    ).select(F.explode("top.item").alias("text_sha256"))
    winners = stored(
        digests.join(F.broadcast(frequent), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "frequent-digests",
    )
    columns = (
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
    copies = Window.partitionBy("text_sha256")
    common = digests.join(F.broadcast(winners), "text_sha256").select(*columns)
    rare = (
        digests.join(F.broadcast(winners), "text_sha256", "left_anti")
        .withColumn("keep_id", F.max("doc_id").over(copies))
        .withColumn("group_size", F.count(F.lit(1)).over(copies))
        .select(*columns)
    )
    return common.unionByName(rare)


def drop_exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`documents` without the rows whose text a kept row repeats."""
    dropped = exact_duplicates(documents, id_col, text_col).where(~F.col("kept")).select(F.col("doc_id").alias(id_col))
    return without_ids(documents, dropped, id_col)


def without_ids(documents: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of `documents` whose id is not in `dropped`, columns unchanged."""
    ids = small_side(stored(dropped.distinct(), "dropped-ids"))
    left, right = documents.alias("documents"), ids.alias("dropped")
    match = F.col(f"documents.{id_col}").eqNullSafe(F.col(f"dropped.{id_col}"))
    return left.join(right, match, "left_anti")
