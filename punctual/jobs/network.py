"""Route-network, approximate-statistics and model jobs over the flight
table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions import completed, not_cancelled
from punctual.operators import approx, graph, models
from punctual.operators.ranking import ascending
from punctual.session import scratch_path
from punctual.sources.tables import read_flights


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of arrival delay per carrier over
    completed flights."""
    rows = read_flights(spark, data_dir).where(completed())
    return approx.quantiles(rows, ["carrier"], "arr_delay", [0.5, 0.9], ["p50", "p90"]).orderBy(
        *ascending("carrier")
    )


def approx_distinct_routes_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct (origin, dest) routes per carrier."""
    flights = read_flights(spark, data_dir)
    route = F.when(
        F.col("origin").isNotNull() & F.col("dest").isNotNull(), F.struct("origin", "dest")
    )
    return approx.distinct_count(flights, ["carrier"], route, "approx_routes").orderBy(*ascending("carrier"))


def approx_distinct_destinations_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct destinations per origin."""
    flights = read_flights(spark, data_dir)
    return approx.distinct_count(flights, ["origin"], F.col("dest"), "approx_dests").orderBy(
        *ascending("origin")
    )


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every airport over the route network weighted by flight counts."""
    return graph.pagerank(read_flights(spark, data_dir)).orderBy(F.desc("pagerank"), "airport")


def airport_reachability(spark: SparkSession, data_dir: str, source: str = "CMI") -> DataFrame:
    """Airports reachable from `source` over legs of flights not cancelled."""
    return graph.reachable_from(read_flights(spark, data_dir), source, not_cancelled()).orderBy("hops", "airport")


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport with the smallest code of its connected group in the route network."""
    return graph.connected_components(read_flights(spark, data_dir)).orderBy("component", "airport")


def late_arrival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate the late-arrival model on the later year."""
    return models.late_arrival_model(read_flights(spark, data_dir), scratch_path(spark, "late_arrival_model"))


def departure_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate the departure-delay model against the mean."""
    return models.departure_delay_model(
        read_flights(spark, data_dir), scratch_path(spark, "departure_delay_model")
    )
