"""The flight table's fixed schema, the raw-record positions it comes from,
and the airport lists the analyses use by default."""

from __future__ import annotations

from pyspark.sql import types as T

# Flight columns, in the fixed order of the compact CSV records.
FLIGHT_COLUMNS = (
    "flight_date",
    "carrier",
    "flight_num",
    "origin",
    "dest",
    "dep_time",
    "dep_delay",
    "arr_time",
    "arr_delay",
    "cancelled",
    "diverted",
)

FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("flight_date", T.DateType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("flight_num", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("dep_time", T.IntegerType()),
        T.StructField("dep_delay", T.DoubleType()),
        T.StructField("arr_time", T.IntegerType()),
        T.StructField("arr_delay", T.DoubleType()),
        T.StructField("cancelled", T.DoubleType()),
        T.StructField("diverted", T.DoubleType()),
    ]
)

FLIGHT_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FLIGHT_SCHEMA.fields)

# Zero-based positions of the flight columns in a raw wide on-time record,
# in the order of FLIGHT_COLUMNS.
RAW_POSITIONS = (5, 6, 10, 11, 17, 24, 25, 35, 36, 41, 43)

# A raw record needs at least this many fields to reach the last position.
MIN_RAW_FIELDS = 44

# How each raw position is typed: date, text, integer clock time or decimal.
RAW_KINDS = ("date", "text", "text", "text", "text", "int", "decimal", "int", "decimal", "decimal", "decimal")

# Default origins of the per-origin rankings (carriers and destinations).
DEFAULT_ORIGINS = ("CMI", "BWI", "MIA", "LAX", "IAH", "SFO")

# Default origin and destination lists of the per-route ranking; every
# origin is paired with every destination.
DEFAULT_ROUTE_ORIGINS = ("CMI", "IND", "DFW", "LAX", "JFK", "ATL")
DEFAULT_ROUTE_DESTS = ("ORD", "CMH", "IAH", "SFO", "LAX", "PHX")

# Prefix of the compact CSV output written for each archive.
COMPACT_OUTPUT_PREFIX = "On_Time_Filtered_"
