"""Connected components of a large set of links, by alternating stars: each
node first passes its larger, then its smaller neighbours on to the least node
it knows, until all links lead to the least node of their component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """`id` and `root`, the least id of its component, for every linked id
    that is not a root itself.  `links` has the columns `a` and `b`."""
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.min("root").alias("least")).withColumn("least", F.least("id", "least"))
        large = both.join(least, "id").where("root > id").select(F.col("root").alias("id"), F.col("least").alias("root"))
        large = stored(large.where("id <> root").distinct(), "links")
        least = large.groupBy("id").agg(F.min("root").alias("least"))
        small = large.join(least, "id").where("root <> least").select(F.col("root").alias("id"), F.col("least").alias("root"))
        edges = stored(
            small.unionByName(least.select("id", F.col("least").alias("root"))).distinct(), "links"
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
