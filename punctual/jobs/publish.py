"""Publishing jobs: reports and keyed tables built from the flight table of
a data folder, returned as read back.  Reports go to the folder `output`, which
must not exist; other tables, and reports without one, go below the session's
shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctual.plans import publish as P
from punctual.session import scratch_path
from punctual.sources.tables import read_flights


def airport_traffic_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish airport traffic as one sorted CSV report and read it back."""
    return P.airport_traffic_report(read_flights(spark, data_dir), output or scratch_path(spark, "airport_traffic_report"))


def carrier_delay_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish the carrier arrival-delay ranking as one sorted CSV report and read it back."""
    return P.carrier_delay_report(read_flights(spark, data_dir), output or scratch_path(spark, "carrier_delay_report"))


def weekday_delay_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish and print the weekday arrival-delay ranking as one sorted CSV report."""
    return P.weekday_delay_report(read_flights(spark, data_dir), output or scratch_path(spark, "weekday_delay_report"))


def keyed_carriers_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish carriers by origin as a keyed table partitioned by origin and read it back."""
    return P.keyed_carriers_by_origin(read_flights(spark, data_dir), scratch_path(spark, "keyed_carriers_by_origin"))


def keyed_destinations_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish destinations by origin as a keyed table partitioned by origin and read it back."""
    return P.keyed_destinations_by_origin(
        read_flights(spark, data_dir), scratch_path(spark, "keyed_destinations_by_origin")
    )


def keyed_carriers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish carriers by route as a keyed table partitioned by origin and read it back."""
    return P.keyed_carriers_by_route(read_flights(spark, data_dir), scratch_path(spark, "keyed_carriers_by_route"))


def keyed_lookup_origin(spark: SparkSession, data_dir: str, origin: str = "LAX", k: int = 10) -> DataFrame:
    """Publish carriers by origin, then look up one origin's best carriers."""
    table = scratch_path(spark, "keyed_carriers_by_origin")
    P.keyed_carriers_by_origin(read_flights(spark, data_dir), table)
    return P.lookup_carriers_by_origin(spark, table, origin, k)


def keyed_lookup_route(
    spark: SparkSession, data_dir: str, origin: str = "LAX", dest: str = "SFO", k: int = 10
) -> DataFrame:
    """Publish carriers by route, then look up one route's best carriers."""
    table = scratch_path(spark, "keyed_carriers_by_route")
    P.keyed_carriers_by_route(read_flights(spark, data_dir), table)
    return P.lookup_carriers_by_route(spark, table, origin, dest, k)
