"""Mixing sources to target weights.

Source weights are their token shares raised to an exponent between 0 (all
sources equal) and 1 (natural shares) and normalised.  The exponent is found
by bisection: as flat as the target entropy asks for, unless a source would
then be repeated more often than allowed.  The weights are realised under a
token budget: every source is read in permuted order, pass after pass, until
its share of the budget is used, and each block of the mix takes an equal
part of every source's reading.  Unless a caller gives a mix of their own, the
budget is the least that reads every source in full."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.llm.tables import stored

# Halvings of the exponent's interval: PASSES aggregations over the sources,
# each of which evaluates all points that LEVELS halvings can reach.
PASSES, LEVELS = 5, 6
# Documents are permuted in chunks of about this many tokens, so running
# totals need no task that holds a whole source.
CHUNK_TOKENS = 50_000


@dataclass(frozen=True)
class Mix:
    """`entropy` is the target as a part of the largest possible entropy;
    `max_repeats` how often a source may be read; `budget_tokens` the size of
    the mix (None: as many tokens as the documents have).  `read_all` takes the
    least budget that reads every source in full instead."""

    entropy: float = 0.95
    max_repeats: float = 4.0
    budget_tokens: int | None = None
    blocks: int = 64
    seed: int = 17
    read_all: bool = False


WHOLE = Mix(read_all=True)


def word_count(text: Column) -> Column:
    """Words of a text, the measure of its tokens; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def mixing_exponent(sources: DataFrame, total: int, budget: int, mix: Mix) -> float:
    """The exponent for `sources` (one row each, with its `tokens`)."""
    share = F.col("tokens") / F.lit(float(total))
    n = sources.count()
    if n < 2:
        return 1.0
    target = mix.entropy * math.log(n)
    low, high = 0.0, 1.0
    steps = 2**LEVELS
    budget_share = F.col("least_read") * F.col("z") if mix.read_all else F.lit(budget / total)
    for _ in range(PASSES):
        width = (high - low) / steps
        found = (
            sources.select(share.alias("share"), F.explode(F.sequence(F.lit(1), F.lit(steps - 1))).alias("point"))
            .withColumn("exponent", F.lit(low) + F.col("point") * F.lit(width))
            .groupBy("exponent")
            .agg(
                F.sum(F.pow("share", "exponent")).alias("z"),
                F.sum(F.pow("share", "exponent") * F.log("share")).alias("s"),
                F.max(F.pow("share", F.col("exponent") - 1)).alias("steepest"),
                F.max(F.pow("share", 1 - F.col("exponent"))).alias("least_read"),
            )
            .select(
                "exponent",
                (F.log("z") - F.col("exponent") * F.col("s") / F.col("z")).alias("entropy"),
                (budget_share * F.col("steepest") / F.col("z")).alias("repeats"),
            )
        )
        # Both fall as the exponent grows: it may rise while the entropy stays
        # on target, and must rise while a source repeats too often.
        rising = found.where((F.col("entropy") > target) | (F.col("repeats") > mix.max_repeats))
        best = rising.agg(F.max("exponent")).first()[0]
        low = low if best is None else best
        high = low + width
    return high


def mix_sources(
    documents: DataFrame, mix: Mix = WHOLE, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """The mix as one row per reading of a document: `doc_id`, `source`,
    `pass` (0 for its first reading), `block`, `place` (order inside the
    block), `n_tokens` and the source's `weight`.

    Rows without a source form a source of their own.  Documents without a
    word have no tokens to weigh and are read in their source's first pass.
    An empty table gives an empty mix.  A budget that needs more than
    `max_repeats` readings of everything is refused."""
    sized = stored(
        documents.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).cast("string").alias("source"),
            word_count(F.col(text_col)).alias("n_tokens"),
        ),
        "mix-sizes",
    )
    sources = stored(sized.groupBy("source").agg(F.sum("n_tokens").alias("tokens")), "mix-sources")
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    budget = total if mix.budget_tokens is None else mix.budget_tokens
    if budget > mix.max_repeats * total:
        raise ValueError(f"{budget} tokens need more than {mix.max_repeats} readings of {total} tokens")
    worded = sources.where("tokens > 0")
    exponent = mixing_exponent(worded, total, budget, mix) if total else 1.0
    raised = F.pow(F.col("tokens") / F.lit(float(total or 1)), F.lit(exponent))
    norm, largest = worded.agg(F.sum(raised), F.max("tokens")).first()
    norm = norm or 1.0
    if mix.read_all and total:
        # The largest source has the smallest weight against its share.
        budget = total * norm * (largest / total) ** (1 - exponent)
    weight = F.when(F.col("tokens") > 0, raised / F.lit(norm)).otherwise(F.lit(0.0))
    wanted = F.round(weight * budget) if mix.read_all else weight * budget
    plan = sources.select(
        F.col("source").alias("plan_source"), "tokens", weight.alias("weight"), wanted.alias("wanted")
    ).withColumns(
        {
            "passes": F.greatest(F.lit(1), F.ceil(F.col("wanted") / F.greatest("tokens", F.lit(1)))).cast("int"),
            "chunks": F.ceil((F.col("tokens") + 1) / F.lit(CHUNK_TOKENS)),
        }
    )
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(mix.seed), "pass", "doc_id", "source"), 11) / F.lit(float(2**53))
    readings = (
        sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)))
        .withColumn("drawn", drawn)
        .withColumn("chunk", F.floor(F.col("drawn") * F.col("chunks")))
    )
    chunk = Window.partitionBy("source", "pass", "chunk").orderBy("drawn", "doc_id")
    inside = readings.withColumn(
        "before", F.sum("n_tokens").over(chunk.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_tokens")
    )
    order = Window.partitionBy("chunk_source").orderBy("chunk_pass", "chunk_no")
    chunks = (
        readings.groupBy(
            F.col("source").alias("chunk_source"), F.col("pass").alias("chunk_pass"), F.col("chunk").alias("chunk_no")
        )
        .agg(F.sum("n_tokens").alias("chunk_tokens"))
        .withColumn(
            "earlier",
            F.sum("chunk_tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("chunk_tokens"),
        )
    )
    start = F.col("before") + F.col("earlier")
    same_chunk = (
        F.col("source").eqNullSafe(F.col("chunk_source"))
        & (F.col("pass") == F.col("chunk_pass"))
        & (F.col("chunk") == F.col("chunk_no"))
    )
    return (
        inside.join(chunks, same_chunk)
        .where((start < F.col("wanted")) | ((F.col("n_tokens") == 0) & (F.col("pass") == 0)))
        .select(
            "doc_id",
            "source",
            "pass",
            F.least(
                F.lit(mix.blocks - 1), F.floor(start / F.greatest("wanted", F.lit(1.0)) * F.lit(mix.blocks))
            ).cast("int").alias("block"),
            F.xxhash64(F.lit(mix.seed), F.lit("place"), "pass", "doc_id").alias("place"),
            "n_tokens",
            "weight",
        )
    )


def mixed_documents(documents: DataFrame, mix: Mix = WHOLE, id_col: str = "doc_id") -> DataFrame:
    """The documents of the mix, columns unchanged: a document appears as
    often as the mix reads it, and not at all if a budget set in `mix` ends before
    it.
    Rows that share an id are mixed as one document."""
    readings = (
        mix_sources(documents.dropDuplicates([id_col]), mix, id_col)
        .groupBy(F.col("doc_id").alias("mixed_doc_id"))
        .agg(F.count(F.lit(1)).cast("int").alias("mixed_readings"))
    )
    left = documents.select(F.struct("*").alias("document"))
    return (
        left.join(readings, F.col(f"document.{id_col}").eqNullSafe(F.col("mixed_doc_id")))
        .select("document", F.explode(F.sequence(F.lit(1), F.col("mixed_readings"))))
        .select("document.*")
    )
