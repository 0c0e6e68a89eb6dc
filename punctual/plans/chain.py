"""The whole chain: archive tree to published rankings.

1. Ingest the archives into compact per-archive outputs (with a manifest).
2. Store the ingested flights once as month-partitioned Parquet, so the six
   analyses scan typed, pruned columns instead of re-parsing text.
3. Publish the three report rankings as CSV and the three per-origin
   rankings as keyed tables.

Returns one row per published output with its kind, location and rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.plans import publish as P
from punctual.plans.ingest import ingest_archives
from punctual.schema import FLIGHT_COLUMNS
from punctual.sinks.partitioned import read_by_month, write_by_month


def archives_to_ranking(archives: DataFrame, out_root: str, partitions: int | None = None) -> DataFrame:
    spark = archives.sparkSession
    root = out_root.rstrip("/")
    records = ingest_archives(archives, f"{root}/compact", partitions=partitions)
    write_by_month(records.select(*FLIGHT_COLUMNS), f"{root}/flights")
    flights = read_by_month(spark, f"{root}/flights").select(*FLIGHT_COLUMNS)

    outputs = [
        ("airport_traffic", "report", f"{root}/reports/airport_traffic", P.airport_traffic_report),
        ("carrier_arrival_delay", "report", f"{root}/reports/carrier_arrival_delay", P.carrier_delay_report),
        ("weekday_arrival_delay", "report", f"{root}/reports/weekday_arrival_delay", P.weekday_delay_report),
        ("carriers_by_origin", "keyed", f"{root}/tables/carriers_by_origin", P.keyed_carriers_by_origin),
        ("destinations_by_origin", "keyed", f"{root}/tables/destinations_by_origin", P.keyed_destinations_by_origin),
        ("carriers_by_route", "keyed", f"{root}/tables/carriers_by_route", P.keyed_carriers_by_route),
    ]
    summaries = []
    for name, kind, path, publish in outputs:
        published = publish(flights, path)
        summaries.append(
            published.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("output"), F.lit(kind).alias("kind"), F.lit(path).alias("location"), "rows"
            )
        )
    return reduce(DataFrame.unionByName, summaries)
