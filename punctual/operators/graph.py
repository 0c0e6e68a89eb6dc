"""Graph algorithms over the route network, as iterative DataFrame plans.

Airports are nodes and flights are edges.  Every iteration is a join of the
current node values with the edges followed by an aggregation per node;
the node table is small next to the flights it comes from, so adaptive
execution broadcasts it when its measured size allows and shuffles
otherwise.  Lineage is cut with reliable checkpoints (to the shared
checkpoint folder) every few iterations, so a lost executor recomputes at
most a few steps and plans stay short.  The loop itself runs on the
driver, which only ever receives single numbers (a change measure or a
row count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.operators.aggregates import endpoints
from punctual.session import checkpoint_root


def airports(flights: DataFrame) -> DataFrame:
    """Every non-null origin or destination code, once."""
    return endpoints(flights).where(F.col("airport").isNotNull()).select("airport").distinct()


def route_table(flights: DataFrame, legs_filter: Column | None = None) -> DataFrame:
    """(origin, dest, legs): each pair of airports that any flight has, null
    ones included, with its number of flights that pass `legs_filter`.  It is
    stored, so that the graph comes from one scan of the flights."""
    checkpoint_root(flights.sparkSession)
    legs = F.count(F.lit(1)) if legs_filter is None else F.count_if(legs_filter)
    return flights.groupBy("origin", "dest").agg(legs.alias("legs")).checkpoint()


def weighted_edges(routes: DataFrame) -> DataFrame:
    """(src, dst, w): legs per ordered pair of distinct, non-null airports."""
    return routes.where((F.col("origin") != F.col("dest")) & (F.col("legs") > 0)).select(
        F.col("origin").alias("src"), F.col("dest").alias("dst"), F.col("legs").alias("w")
    )


# Node vectors up to this many rows are broadcast to the edge partitions;
# beyond it each step joins by shuffling instead.
BROADCAST_NODES_LIMIT = 2_000_000

# Rows per partition of the edge table inside the loop: the route graph is
# small next to the flights, so a step over it should run as a few tasks,
# not as many as the flight scan used.
EDGE_ROWS_PER_PARTITION = 1_000_000


def _sized(df: DataFrame, rows: int) -> DataFrame:
    """`df` coalesced to one partition per EDGE_ROWS_PER_PARTITION rows."""
    wanted = max(1, -(-rows // EDGE_ROWS_PER_PARTITION))
    return df.coalesce(wanted) if df.rdd.getNumPartitions() > wanted else df


def pagerank(
    flights: DataFrame,
    damping: float = 0.85,
    tolerance: float = 2e-4,
    block: int = 10,
) -> DataFrame:
    """PageRank of every airport, with edges weighted by flight counts and
    the mass of airports without outgoing flights spread evenly.

    With M = damping * P, P the row-normalised weights (rows of airports
    without outgoing flights all zero), the scores are r = x / sum(x) where
    x solves x = 1 + M^T x.  Writing x = 1 + y, the loop iterates only the
    incoming mass y = b + M^T y with b = M^T 1, so each step is one join of
    the edges with the current vector and one sum per target airport, and
    airports nobody flies to never enter the loop.

    Convergence is geometric with ratio at most `damping`; the loop stops
    once no airport's score changed by more than `tolerance` (relative)
    over a block of steps, which bounds the remaining error per airport by
    tolerance * damping**block / (1 - damping**block).  The vector's row
    count is measured before it is broadcast."""
    routes = route_table(flights)
    nodes = airports(routes)
    edges = weighted_edges(routes)
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    transitions = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.lit(damping) * F.col("w") / F.col("_out")).alias("m"))
        .checkpoint()
    )
    transitions = _sized(transitions, transitions.count())
    base = transitions.groupBy("dst").agg(F.sum("m").alias("y")).checkpoint()
    targets = base.count()
    base = _sized(base, targets)
    small = targets <= BROADCAST_NODES_LIMIT

    def step(y: DataFrame) -> DataFrame:
        sources = y.withColumnRenamed("dst", "src").withColumnRenamed("y", "_ys")
        if small:
            sources = F.broadcast(sources)
        flow = transitions.join(sources, "src").select("dst", (F.col("m") * F.col("_ys")).alias("y"))
        return base.unionByName(flow).groupBy("dst").agg(F.sum("y").alias("y"))

    y = base
    while True:
        previous = y
        for _ in range(block):
            y = step(y)
        y = y.checkpoint()
        worst = (
            y.join(previous.withColumnRenamed("y", "_prev"), "dst")
            .agg(F.max(F.abs(F.col("y") - F.col("_prev")) / (F.lit(1.0) + F.col("y"))).alias("c"))
            .first()["c"]
        )
        if worst is None or worst <= tolerance:
            break
    scores = nodes.join(y.withColumnRenamed("dst", "airport"), "airport", "left").select(
        "airport", (F.lit(1.0) + F.coalesce(F.col("y"), F.lit(0.0))).alias("x")
    )
    total = scores.agg(F.sum("x")).first()[0]
    return scores.select("airport", (F.col("x") / F.lit(total)).alias("pagerank"))


def reachable_from(flights: DataFrame, source: str, legs_filter: Column | None = None) -> DataFrame:
    """Every airport reachable from `source` by flown legs, with the fewest
    legs needed (breadth-first, one join per level).  The source has 0 hops
    when it appears in any flight."""
    routes = route_table(flights, legs_filter)
    legs = weighted_edges(routes).select("src", "dst")
    start = (
        routes.where((F.col("origin") == source) | (F.col("dest") == source))
        .select(F.lit(source).alias("airport"), F.lit(0).alias("hops"))
        .limit(1)
        .checkpoint()
    )
    visited = start
    frontier = start
    hops = 0
    while True:
        hops += 1
        reached = (
            frontier.select(F.col("airport").alias("src"))
            .join(legs, "src")
            .select(F.col("dst").alias("airport"))
            .distinct()
            .join(visited.select("airport"), "airport", "left_anti")
            .select("airport", F.lit(hops).alias("hops"))
            .checkpoint()
        )
        if reached.isEmpty():
            break
        visited = visited.unionByName(reached).checkpoint()
        frontier = reached
    return visited


def connected_components(flights: DataFrame) -> DataFrame:
    """Each airport with the byte-wise smallest code of its connected group,
    linking airports flown between in either direction.  Labels spread by
    taking the minimum over neighbours until no label changes."""
    routes = route_table(flights)
    pairs = weighted_edges(routes).select("src", "dst")
    links = (
        pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    )
    labels = airports(routes).select("airport", F.col("airport").alias("component")).checkpoint()
    while True:
        offered = links.join(labels.withColumnRenamed("airport", "src"), "src").select(
            F.col("dst").alias("airport"), "component"
        )
        updated = (
            labels.unionByName(offered).groupBy("airport").agg(F.min("component").alias("component")).checkpoint()
        )
        changed = (
            updated.join(labels.withColumnRenamed("component", "_old"), "airport")
            .where(F.col("component") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            break
    return labels


# Reference SQL for the connected groups: every label that can travel along
# links reaches every airport of its group, so the smallest one reached is
# the group's label (a group of s airports produces s * s walk rows).
ROUTE_NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE pairs AS (
  SELECT origin AS a, dest AS b FROM flights
  WHERE origin IS NOT NULL AND dest IS NOT NULL AND origin <> dest
),
links AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
nodes AS (
  SELECT origin AS airport FROM flights WHERE origin IS NOT NULL
  UNION SELECT dest FROM flights WHERE dest IS NOT NULL
),
walk(airport, label) AS (
  SELECT airport, airport FROM nodes
  UNION
  SELECT l.b, w.label FROM walk w JOIN links l ON l.a = w.airport
)
SELECT airport, min(label) AS component FROM walk GROUP BY airport ORDER BY component, airport
"""


# Reference SQL for reachability from CMI over legs of flights not
# cancelled: a breadth-first walk as a recursive query, bounded by the
# number of airports (no shortest path is longer).
AIRPORT_REACHABILITY_SQL = """
WITH RECURSIVE legs AS (
  SELECT DISTINCT origin AS src, dest AS dst FROM flights
  WHERE cancelled = 0 AND origin IS NOT NULL AND dest IS NOT NULL
),
walk(airport, hops) AS (
  SELECT 'CMI', 0 WHERE EXISTS (SELECT 1 FROM flights WHERE origin = 'CMI' OR dest = 'CMI')
  UNION
  SELECT l.dst, w.hops + 1 FROM walk w JOIN legs l ON l.src = w.airport
  WHERE w.hops < (SELECT count(*) FROM (SELECT src FROM legs UNION SELECT dst FROM legs))
)
SELECT airport, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY airport ORDER BY hops, airport
"""
