"""punctual: flight punctuality analytics on Apache Spark.

The library turns airline on-time records into rankings of airports,
carriers, weekdays, destinations and routes.  Every operator is a plain
function over DataFrames: it declares a logical plan with the DataFrame API
and leaves physical planning to Catalyst, so filters and projections reach
the Parquet scan and aggregations run partially before each shuffle.

Layout
------
schema       the fixed eleven-column flight schema and default airport lists
functions    column expressions: row populations, airport lists, calendar,
             raw CSV field access and strict typing
operators    aggregations, rankings, global indexing, approximate sketches,
             graph algorithms and models
sources      readers: flight tables, raw CSV lines, ZIP archive trees
sinks        writers: single-file reports, keyed tables, compact CSV,
             month-partitioned Parquet
plans        the analyses and the ingest chain composed from the above
streaming    the same analyses and ingest as Structured Streaming queries
jobs         runnable jobs that take a data folder and return a DataFrame
"""

__version__ = "0.1.0"
