"""How archives that arrive later revise figures already published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions import completed, month_start
from punctual.sources.archives import archive_lines, archive_records


def delay_revisions(records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The history of each carrier's monthly mean arrival delay: one row for
    every archive that holds completed flights of that carrier and month.

    `records` are flights with the `path` of their archive and `arrivals` gives
    each path's `modification_time`, which orders the archives (ties by path).
    `flights` and `avg_delay` cover this archive and all before it.

    Records are added up per archive first, so what is ordered is a few rows for
    each month and carrier."""
    used = records.where(completed()).dropna(subset=["flight_date", "carrier", "arr_delay"])
    added = used.groupBy(month_start("flight_date").alias("month"), "carrier", "path").agg(
        F.count(F.lit(1)).alias("new_flights"), F.sum("arr_delay").alias("minutes")
    )
    arrived = Window.partitionBy("month", "carrier").orderBy("modification_time", "path")
    so_far = arrived.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flights = F.sum("new_flights").over(so_far)
    return (
        added.join(arrivals.select("path", "modification_time"), "path")
        .select(
            "month",
            "carrier",
            "path",
            "modification_time",
            F.row_number().over(arrived).alias("revision"),
            "new_flights",
            flights.alias("flights"),
            (F.sum("minutes").over(so_far) / flights).alias("avg_delay"),
        )
        .withColumn("prev_avg_delay", F.lag("avg_delay").over(arrived))
        .drop("modification_time")
    )


def carrier_delay_revisions(archives: DataFrame, partitions: int | None = None) -> DataFrame:
    """`delay_revisions` of the records in an archive tree, read straight from
    the archives."""
    return delay_revisions(archive_records(archive_lines(archives, partitions=partitions)), archives)


# Over views `records` (flights with `path`) and `ontime_archives`.
DELAY_REVISIONS_SQL = """
WITH used AS (
  SELECT CAST(date_trunc('month', flight_date) AS DATE) AS month, carrier, path, arr_delay, modification_time
  FROM records JOIN ontime_archives USING (path)
  WHERE cancelled = 0 AND diverted = 0 AND flight_date IS NOT NULL AND carrier IS NOT NULL AND arr_delay IS NOT NULL
), archives AS (SELECT DISTINCT month, carrier, path, modification_time FROM used)
, figures AS (
  SELECT a.month, a.carrier, a.path, a.modification_time, count_if(u.path = a.path) AS new_flights,
         count(*) AS flights, avg(u.arr_delay) AS avg_delay
  FROM archives a JOIN used u ON u.month = a.month AND u.carrier = a.carrier
   AND (u.modification_time, u.path) <= (a.modification_time, a.path)
  GROUP BY ALL
)
SELECT month, carrier, path, CAST(row_number() OVER w AS INTEGER) AS revision, new_flights, flights, avg_delay,
       lag(avg_delay) OVER w AS prev_avg_delay
FROM figures WINDOW w AS (PARTITION BY month, carrier ORDER BY modification_time, path)
"""
