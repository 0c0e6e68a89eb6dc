"""A Merkle manifest of a dataset: a digest for every row, source and the
whole, and for every row the proof that ties it to the root.

Rows of a group (a source) are its tree's leaves, in order of their ids.  Every
FANOUT neighbouring nodes are hashed into one until one remains, and the
groups' roots form a tree of their own in the same way.

Leaves are held in blocks of BLOCK.  Above them the blocks exchange subtree
roots like the wires of a butterfly: in each round a block meets the blocks at
its own place in the FANOUT - 1 neighbouring subtrees, hears their roots, and
hashes the parent itself.  Each of them does the same work, but after the last
round every block holds the whole path above it, and nothing has to be sent
down again.  No meeting has more than FANOUT members, whatever a group's size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.llm.tables import small_side, stored
from punctual.operators.indexing import with_global_index

FANOUT = 16
BLOCK = FANOUT**2
# For every level from the leaf up: what its siblings before and after it are.
PROOF = "array<struct<before string, after string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values: each as the number of its bytes, a colon and
    its text, and a null as a dash, so no two rows are written alike."""
    texts = [c.cast("string") for c in columns]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.concat(level.before, node, level.after), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, level by level."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level.before, level.after)), ""), 256)


def joined(nodes: Column) -> Column:
    return F.array_join(nodes, "")


def siblings(nodes: Column, place: Column) -> Column:
    """The neighbours of the node at `place` (from 0) that share its parent."""
    own = place % FANOUT
    return F.struct(
        joined(F.slice(nodes, place - own + 1, own)).alias("before"),
        joined(F.slice(nodes, place + 2, FANOUT - 1 - own)).alias("after"),
    )


def exchange_roots(nodes: DataFrame) -> DataFrame:
    """`tree`, `place`, `root` and `path` for nodes with the columns `tree`,
    `place` (from 0), `count` (nodes of the tree) and `node`.

    In a round, nodes stand for subtrees of `span` places.  The last subtree
    may have fewer; its members then also answer at the places it lacks."""
    most = nodes.agg(F.max("count")).first()[0] or 0
    nodes = nodes.withColumn("path", F.array().cast(PROOF))
    span = 1
    while span < most:
        place, count = F.col("place"), F.col("count")
        digit = F.floor(place / span) % FANOUT
        seat = place % span
        partial = (F.floor(place / span) == F.floor(count / span)) & (digit > 0)
        seats = F.when(partial, F.sequence(seat, F.lit(span - 1), F.greatest(count % span, F.lit(1)))).otherwise(F.array(seat))
        meeting = Window.partitionBy("tree", F.floor(place / (span * FANOUT)), "seat")
        heard = nodes.withColumn("digit", digit).withColumn("seat", F.explode(seats)).withColumn(
            "heard", F.sort_array(F.collect_list(F.struct("digit", "node")).over(meeting))
        )
        level = F.struct(
            *(
                joined(F.transform(F.filter("heard", chosen), lambda x: x.node)).alias(side)
                for side, chosen in (
                    ("before", lambda x: x.digit < F.col("digit")),
                    ("after", lambda x: x.digit > F.col("digit")),
                )
            )
        )
        # A tree that is down to one node is done.
        grows = count > span
        parent = F.sha2(joined(F.transform("heard", lambda x: x.node)), 256)
        nodes = heard.where(F.col("seat") == seat).select(
            "tree",
            "place",
            "count",
            F.when(grows, parent).otherwise(F.col("node")).alias("node"),
            F.when(grows, F.concat("path", F.array(level))).otherwise(F.col("path")).alias("path"),
        )
        span *= FANOUT
    return nodes.select("tree", "place", F.col("node").alias("root"), "path")


def merkle_manifest(
    documents: DataFrame,
    digest: Column,
    id_col: str = "doc_id",
    group_col: str = "source",
    carried: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per row of `documents`: `doc_id`, `leaf` (its `digest`),
    `subroot` (its group's root), `root` and `proof`, plus the columns that
    `carried` names and computes from the same row.

    Null groups and null ids come first.  Rows with the same id follow their
    digests; rows equal in both are alike, so either order gives the same
    tree.  An empty table has no rows and no root."""
    carried = dict(carried or {})
    leaves = stored(
        documents.select(
            F.col(id_col).alias("doc_id"),
            F.col(group_col).cast("string").alias("group"),
            digest.alias("leaf"),
            *(column.alias(name) for name, column in carried.items()),
        ),
        "manifest-leaves",
    )
    ordered = with_global_index(leaves, ["group", "doc_id", "leaf"], "position")
    groups = ordered.groupBy("group").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("leaves"))
    trees = stored(with_global_index(groups, ["group"], "tree"), "manifest-groups").withColumnRenamed("group", "tree_group")
    placed = ordered.join(small_side(trees), F.col("group").eqNullSafe(F.col("tree_group")))
    place = F.col("position") - F.col("first")
    member = F.struct(place.alias("place"), "doc_id", "leaf", *carried)
    blocks = placed.groupBy("tree", "leaves", F.floor(place / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )
    nodes = F.col("members.leaf")
    parents = F.transform(
        F.sequence(F.lit(0), F.floor((F.size("members") - 1) / FANOUT).cast("int")),
        lambda i: F.sha2(joined(F.slice(nodes, i * FANOUT + 1, FANOUT)), 256),
    )
    blocks = stored(blocks.withColumn("parents", parents), "manifest-blocks")
    top = (
        F.when(F.col("leaves") > FANOUT, F.sha2(joined(F.col("parents")), 256))
        .when(F.col("leaves") > 1, F.col("parents")[0])
        .otherwise(F.col("members")[0].leaf)
    )
    subtrees = stored(
        exchange_roots(
            blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("leaves") / BLOCK).alias("count"), top.alias("node"))
        ),
        "manifest-subtrees",
    )
    whole = exchange_roots(
        subtrees.where("place = 0").select(
            F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(trees.count()).alias("count"), F.col("root").alias("node")
        )
    ).select(F.col("place").alias("tree"), "root", F.col("path").alias("last"))
    above = subtrees.select("tree", F.col("place").alias("block"), F.col("root").alias("subroot"), "path").join(whole, "tree")
    nothing = F.array().cast(PROOF)
    leaves_of, parents_of = F.col("members.leaf"), F.col("parents")

    def proof(i: Column) -> Column:
        return F.concat(
            F.when(F.col("leaves") > 1, F.array(siblings(leaves_of, i))).otherwise(nothing),
            F.when(F.col("leaves") > FANOUT, F.array(siblings(parents_of, F.floor(i / FANOUT).cast("int")))).otherwise(nothing),
            F.col("path"),
            F.col("last"),
        )

    rows = F.transform(
        "members", lambda m, i: F.struct(m.doc_id.alias("doc_id"), m.leaf.alias("leaf"), *(m[c].alias(c) for c in carried), proof(i).alias("proof"))
    )
    return (
        blocks.join(above, ["tree", "block"])
        .select("subroot", "root", F.inline(rows))
        .select("doc_id", "leaf", *carried, "subroot", "root", "proof")
    )
