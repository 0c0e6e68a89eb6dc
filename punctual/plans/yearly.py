"""Yearly reports from a tree of monthly archives: airports by traffic, and
carriers and weekdays by mean arrival delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctual.functions import completed, weekday_name
from punctual.operators.ranking import ascending
from punctual.plans.ingest import ingest_archives
from punctual.session import path_exists
from punctual.sinks.reports import CSV_TEXT_OPTIONS

RANKINGS_SCHEMA = "year int, ranking string, position int, name string, value double"


def yearly_rankings(flights: DataFrame) -> DataFrame:
    """Three whole rankings for every year of `flight_date`, a null date's
    included: `airports` by departures plus arrivals, busiest first, and
    `carriers` and `weekdays` by mean arrival delay over completed flights,
    least first.  `position` counts from 1; ties go by name, nulls last.

    The flights are read once: each gives a row to every ranking it counts in,
    and those are added up before the shuffle."""

    def entry(ranking, name, delay):
        return F.struct(F.lit(ranking).alias("ranking"), name.alias("name"), delay.alias("delay"))

    nothing = F.lit(None).cast("double")
    traffic = F.array(entry("airports", F.col("origin"), nothing), entry("airports", F.col("dest"), nothing))
    delays = F.array(
        entry("carriers", F.col("carrier"), F.col("arr_delay")),
        entry("weekdays", weekday_name("flight_date"), F.col("arr_delay")),
    )
    entries = F.when(completed(), F.concat(traffic, delays)).otherwise(traffic)
    value = F.when(F.col("ranking") == "airports", F.count("name").cast("double")).otherwise(F.avg("delay"))
    valued = (
        flights.select(F.year("flight_date").alias("year"), F.inline(entries))
        .groupBy("year", "ranking", "name")
        .agg(value.alias("value"))
    )
    best_first = F.when(F.col("ranking") == "airports", -F.col("value")).otherwise(F.col("value"))
    order = Window.partitionBy("year", "ranking").orderBy(F.asc_nulls_last(best_first), *ascending("name"))
    return valued.select("year", "ranking", F.row_number().over(order).alias("position"), "name", "value")


def yearly_reports(archives: DataFrame, out_dir: str, partitions: int | None = None) -> DataFrame:
    """Ingest an archive tree and publish its yearly rankings below `out_dir`,
    which must not exist yet: `compact/` holds one headerless CSV per usable
    archive, and `reports/year=<year>/ranking=<ranking>/` one sorted CSV file
    with a header.  Returns the reports as read back.

    All rows of a ranking and year meet in one task, which writes its file; a
    ranking has a row per airport, carrier or weekday."""
    spark = archives.sparkSession
    if path_exists(spark, out_dir):
        raise FileExistsError(f"{out_dir} exists already; give a new folder for the reports")
    flights = ingest_archives(archives, f"{out_dir}/compact", partitions=partitions)
    (
        yearly_rankings(flights)
        .repartition("year", "ranking")
        .sortWithinPartitions("year", "ranking", "position")
        .write.partitionBy("year", "ranking")
        .options(header=True, **CSV_TEXT_OPTIONS)
        .csv(f"{out_dir}/reports")
    )
    return read_yearly_reports(spark, out_dir)


def read_yearly_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """All yearly reports below `out_dir`."""
    reports = spark.read.schema(RANKINGS_SCHEMA).options(header=True, multiLine=True, **CSV_TEXT_OPTIONS)
    return reports.csv(f"{out_dir}/reports").select("year", "ranking", "position", "name", "value")


YEARLY_RANKINGS_SQL = """
WITH used AS (SELECT *, CAST(year(flight_date) AS INTEGER) AS year FROM flights),
entries AS (
  SELECT year, 'airports' AS ranking, origin AS name, NULL AS delay FROM used
  UNION ALL SELECT year, 'airports', dest, NULL FROM used
  UNION ALL SELECT year, 'carriers', carrier, arr_delay FROM used WHERE cancelled = 0 AND diverted = 0
  UNION ALL SELECT year, 'weekdays', upper(dayname(flight_date)), arr_delay FROM used WHERE cancelled = 0 AND diverted = 0
), valued AS (
  SELECT year, ranking, name, CASE ranking WHEN 'airports' THEN CAST(count(name) AS DOUBLE) ELSE avg(delay) END AS value
  FROM entries GROUP BY year, ranking, name
)
SELECT year, ranking, CAST(row_number() OVER (PARTITION BY year, ranking
         ORDER BY CASE ranking WHEN 'airports' THEN -value ELSE value END NULLS LAST, name NULLS LAST) AS INTEGER) AS position,
       name, value
FROM valued
"""
