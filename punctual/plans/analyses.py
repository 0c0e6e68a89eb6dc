"""The flight analyses: rankings of airports, carriers, weekdays,
destinations and routes, plus the wider profiles built on the same
aggregates.

Each function takes the typed flight DataFrame and returns a lazy,
ordered DataFrame.  Rankings break ties on the ranked entity, ascending,
and put null means last.  Codes are compared exactly as stored, so ' ATL '
and 'atl' are airports of their own.

Beside each analysis stands its reference SQL (a `..._SQL` constant): the
same result stated over a `flights` view, used by the test suite to check
the DataFrame plan against an independent engine.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions import (
    between_airports,
    completed,
    departure_hour,
    from_airports,
    month_start,
    not_cancelled,
    weekday_name,
)
from punctual.operators.aggregates import (
    copies,
    endpoint_counts,
    flag_rates,
    mean_delay,
    null_profile,
    role_counts,
)
from punctual.operators.ranking import (
    ascending,
    collapse_to_key,
    delay_order,
    top_k,
    top_k_per_group,
    traffic_order,
)
from punctual.schema import (
    DEFAULT_ORIGINS,
    DEFAULT_ROUTE_DESTS,
    DEFAULT_ROUTE_ORIGINS,
    FLIGHT_COLUMNS,
)

# --------------------------------------------------------------------------
# Row populations and selections


def completed_flights(flights: DataFrame) -> DataFrame:
    """Flights neither cancelled nor diverted, rows unchanged."""
    return flights.where(completed())


COMPLETED_FLIGHTS_SQL = "SELECT * FROM flights WHERE cancelled = 0 AND diverted = 0"


def not_cancelled_flights(flights: DataFrame) -> DataFrame:
    """Flights not cancelled, diverted ones included, rows unchanged."""
    return flights.where(not_cancelled())


NOT_CANCELLED_FLIGHTS_SQL = "SELECT * FROM flights WHERE cancelled = 0"


def flights_from_airports(flights: DataFrame, origins: Iterable[str] = DEFAULT_ORIGINS) -> DataFrame:
    """Flights departing from any listed airport, rows unchanged."""
    return flights.where(from_airports(origins))


FLIGHTS_FROM_AIRPORTS_SQL = (
    "SELECT * FROM flights WHERE origin IN ('CMI', 'BWI', 'MIA', 'LAX', 'IAH', 'SFO')"
)


def flights_between_airports(
    flights: DataFrame,
    origins: Iterable[str] = DEFAULT_ROUTE_ORIGINS,
    dests: Iterable[str] = DEFAULT_ROUTE_DESTS,
) -> DataFrame:
    """Flights whose origin is in one list and destination in the other."""
    return flights.where(between_airports(origins, dests))


FLIGHTS_BETWEEN_AIRPORTS_SQL = """
SELECT * FROM flights
WHERE origin IN ('CMI', 'IND', 'DFW', 'LAX', 'JFK', 'ATL')
  AND dest IN ('ORD', 'CMH', 'IAH', 'SFO', 'LAX', 'PHX')
"""


def flight_weekday_name(flights: DataFrame) -> DataFrame:
    """Each distinct flight date with its upper-case weekday name.  Dates are
    made distinct first, so the name is computed once per date."""
    dates = flights.select("flight_date").distinct()
    return dates.select("flight_date", weekday_name("flight_date").alias("weekday")).orderBy(
        *ascending("flight_date")
    )


FLIGHT_WEEKDAY_NAME_SQL = """
SELECT flight_date, upper(dayname(flight_date)) AS weekday
FROM (SELECT DISTINCT flight_date FROM flights)
ORDER BY flight_date NULLS LAST
"""

# --------------------------------------------------------------------------
# Traffic


def airport_traffic(flights: DataFrame) -> DataFrame:
    """Departures plus arrivals per airport over every reported flight,
    busiest first.  One scan: each row is exploded into its two endpoints."""
    return endpoint_counts(flights).orderBy(*traffic_order("airport"))


AIRPORT_TRAFFIC_SQL = """
SELECT airport, CAST(count(airport) AS BIGINT) AS flights
FROM (SELECT origin AS airport FROM flights UNION ALL SELECT dest FROM flights)
GROUP BY airport
ORDER BY flights DESC, airport NULLS LAST
"""


def airport_flight_counts(flights: DataFrame) -> DataFrame:
    """Flights per airport as origin and as destination, the two partial
    counts whose sum is the airport traffic."""
    return role_counts(flights).orderBy(*ascending("role", "airport"))


AIRPORT_FLIGHT_COUNTS_SQL = """
SELECT 'origin' AS role, origin AS airport, count(origin) AS flights FROM flights GROUP BY origin
UNION ALL
SELECT 'dest' AS role, dest AS airport, count(dest) AS flights FROM flights GROUP BY dest
ORDER BY role, airport NULLS LAST
"""


def airport_traffic_by_union(flights: DataFrame) -> DataFrame:
    """Airport traffic in its two-step form: counts per origin and per
    destination, a union that keeps duplicates, then a sum per airport.
    Equal to `airport_traffic`; kept to check that identity."""
    by_origin = flights.groupBy(F.col("origin").alias("airport")).agg(F.count("origin").alias("n"))
    by_dest = flights.groupBy(F.col("dest").alias("airport")).agg(F.count("dest").alias("n"))
    return (
        by_origin.unionByName(by_dest)
        .groupBy("airport")
        .agg(F.sum("n").cast("bigint").alias("flights"))
        .orderBy(*traffic_order("airport"))
    )


def route_traffic(flights: DataFrame) -> DataFrame:
    """Flights per (origin, dest) route over every reported flight."""
    return (
        flights.groupBy("origin", "dest")
        .agg(F.count(F.lit(1)).alias("flights"))
        .orderBy(*traffic_order("origin", "dest"))
    )


ROUTE_TRAFFIC_SQL = """
SELECT origin, dest, count(*) AS flights FROM flights GROUP BY origin, dest
ORDER BY flights DESC, origin NULLS LAST, dest NULLS LAST
"""


def monthly_airport_traffic(flights: DataFrame) -> DataFrame:
    """Departures plus arrivals per calendar month and airport."""
    dated = flights.select(month_start("flight_date").alias("month"), "origin", "dest")
    return endpoint_counts(dated, "month").orderBy(
        *ascending("month"), *traffic_order("airport")
    )


MONTHLY_AIRPORT_TRAFFIC_SQL = """
SELECT month, airport, CAST(count(airport) AS BIGINT) AS flights
FROM (
  SELECT CAST(date_trunc('month', flight_date) AS DATE) AS month, origin AS airport FROM flights
  UNION ALL
  SELECT CAST(date_trunc('month', flight_date) AS DATE), dest FROM flights
)
GROUP BY month, airport
ORDER BY month NULLS LAST, flights DESC, airport NULLS LAST
"""

# --------------------------------------------------------------------------
# Delay rankings over one key


def carrier_arrival_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per carrier over completed flights, most punctual
    first."""
    rows = flights.where(completed())
    return mean_delay(rows, ["carrier"], "arr_delay").orderBy(*delay_order("carrier"))


CARRIER_ARRIVAL_DELAY_SQL = """
SELECT carrier, avg(arr_delay) AS avg_delay
FROM flights WHERE cancelled = 0 AND diverted = 0
GROUP BY carrier
ORDER BY avg_delay NULLS LAST, carrier NULLS LAST
"""


def weekday_arrival_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per weekday name over completed flights, best day
    first.  A null date forms a null weekday group."""
    rows = flights.where(completed()).select(
        weekday_name("flight_date").alias("weekday"), "arr_delay"
    )
    return mean_delay(rows, ["weekday"], "arr_delay").orderBy(*delay_order("weekday"))


WEEKDAY_ARRIVAL_DELAY_SQL = """
SELECT upper(dayname(flight_date)) AS weekday, avg(arr_delay) AS avg_delay
FROM flights WHERE cancelled = 0 AND diverted = 0
GROUP BY weekday
ORDER BY avg_delay NULLS LAST, weekday NULLS LAST
"""


def carrier_departure_delay(flights: DataFrame) -> DataFrame:
    """Mean departure delay and flight count per carrier over flights not
    cancelled, across every origin."""
    rows = flights.where(not_cancelled())
    return mean_delay(rows, ["carrier"], "dep_delay", with_count=True).orderBy(
        *delay_order("carrier")
    )


CARRIER_DEPARTURE_DELAY_SQL = """
SELECT carrier, count(*) AS flights, avg(dep_delay) AS avg_delay
FROM flights WHERE cancelled = 0
GROUP BY carrier
ORDER BY avg_delay NULLS LAST, carrier NULLS LAST
"""


def departure_hour_delay(flights: DataFrame) -> DataFrame:
    """Mean departure delay per hour of actual departure over flights not
    cancelled; invalid clock times form a null hour."""
    rows = flights.where(not_cancelled()).select(
        departure_hour("dep_time").alias("dep_hour"), "dep_delay"
    )
    return mean_delay(rows, ["dep_hour"], "dep_delay", with_count=True).orderBy(
        *ascending("dep_hour")
    )


DEPARTURE_HOUR_DELAY_SQL = """
SELECT CASE WHEN dep_time BETWEEN 0 AND 2400 AND dep_time % 100 <= 59
            THEN CAST((dep_time // 100) % 24 AS INTEGER) END AS dep_hour,
       count(*) AS flights, avg(dep_delay) AS avg_delay
FROM flights WHERE cancelled = 0
GROUP BY dep_hour
ORDER BY dep_hour NULLS LAST
"""

# --------------------------------------------------------------------------
# Delay rankings over two or three keys


def mean_departure_delay_by_origin(
    flights: DataFrame, entity: str, origins: Iterable[str] | None, with_count: bool
) -> DataFrame:
    """Unordered mean departure delay per (origin, entity) over flights not
    cancelled; the base of the per-origin rankings and their top-k."""
    cond = not_cancelled() if origins is None else not_cancelled() & from_airports(origins)
    return mean_delay(flights.where(cond), ["origin", entity], "dep_delay", with_count)


def mean_arrival_delay_by_route(
    flights: DataFrame, origins: Iterable[str] | None, dests: Iterable[str] | None, with_count: bool
) -> DataFrame:
    """Unordered mean arrival delay per (origin, dest, carrier) over
    completed flights between the two lists (`None` keeps every code)."""
    cond = completed()
    if origins is not None:
        cond = cond & from_airports(origins)
    if dests is not None:
        cond = cond & from_airports(dests, column="dest")
    return mean_delay(flights.where(cond), ["origin", "dest", "carrier"], "arr_delay", with_count)


def carriers_by_origin(
    flights: DataFrame,
    origins: Iterable[str] | None = DEFAULT_ORIGINS,
    with_count: bool = False,
) -> DataFrame:
    """Mean departure delay per (origin, carrier) over flights not cancelled,
    ranked within each origin.  `origins=None` keeps every origin."""
    return mean_departure_delay_by_origin(flights, "carrier", origins, with_count).orderBy(
        *ascending("origin"), *delay_order("carrier")
    )


CARRIERS_BY_ORIGIN_SQL = """
SELECT origin, carrier, avg(dep_delay) AS avg_delay
FROM flights
WHERE cancelled = 0 AND origin IN ('CMI', 'BWI', 'MIA', 'LAX', 'IAH', 'SFO')
GROUP BY origin, carrier
ORDER BY origin, avg_delay NULLS LAST, carrier NULLS LAST
"""

CARRIERS_BY_ORIGIN_ALL_AIRPORTS_SQL = """
SELECT origin, carrier, count(*) AS flights, avg(dep_delay) AS avg_delay
FROM flights WHERE cancelled = 0
GROUP BY origin, carrier
ORDER BY origin NULLS LAST, avg_delay NULLS LAST, carrier NULLS LAST
"""


def destinations_by_origin(
    flights: DataFrame,
    origins: Iterable[str] | None = DEFAULT_ORIGINS,
    with_count: bool = False,
) -> DataFrame:
    """Mean departure delay per (origin, dest) over flights not cancelled,
    ranked within each origin.  `origins=None` keeps every origin."""
    return mean_departure_delay_by_origin(flights, "dest", origins, with_count).orderBy(
        *ascending("origin"), *delay_order("dest")
    )


DESTINATIONS_BY_ORIGIN_SQL = """
SELECT origin, dest, avg(dep_delay) AS avg_delay
FROM flights
WHERE cancelled = 0 AND origin IN ('CMI', 'BWI', 'MIA', 'LAX', 'IAH', 'SFO')
GROUP BY origin, dest
ORDER BY origin, avg_delay NULLS LAST, dest NULLS LAST
"""

DESTINATIONS_BY_ORIGIN_ALL_AIRPORTS_SQL = """
SELECT origin, dest, count(*) AS flights, avg(dep_delay) AS avg_delay
FROM flights WHERE cancelled = 0
GROUP BY origin, dest
ORDER BY origin NULLS LAST, avg_delay NULLS LAST, dest NULLS LAST
"""


def carriers_by_route(
    flights: DataFrame,
    origins: Iterable[str] | None = DEFAULT_ROUTE_ORIGINS,
    dests: Iterable[str] | None = DEFAULT_ROUTE_DESTS,
    with_count: bool = False,
) -> DataFrame:
    """Mean arrival delay per (origin, dest, carrier) over completed flights
    on routes between the two lists, ranked within each route.  `None` for
    both lists keeps every route."""
    return mean_arrival_delay_by_route(flights, origins, dests, with_count).orderBy(
        *ascending("origin", "dest"), *delay_order("carrier")
    )


CARRIERS_BY_ROUTE_SQL = """
SELECT origin, dest, carrier, avg(arr_delay) AS avg_delay
FROM flights
WHERE cancelled = 0 AND diverted = 0
  AND origin IN ('CMI', 'IND', 'DFW', 'LAX', 'JFK', 'ATL')
  AND dest IN ('ORD', 'CMH', 'IAH', 'SFO', 'LAX', 'PHX')
GROUP BY origin, dest, carrier
ORDER BY origin, dest, avg_delay NULLS LAST, carrier NULLS LAST
"""


def route_arrival_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay and completed-flight count per (origin, dest)."""
    rows = flights.where(completed())
    return mean_delay(rows, ["origin", "dest"], "arr_delay", with_count=True).orderBy(
        *delay_order("origin", "dest")
    )


ROUTE_ARRIVAL_DELAY_SQL = """
SELECT origin, dest, count(*) AS flights, avg(arr_delay) AS avg_delay
FROM flights WHERE cancelled = 0 AND diverted = 0
GROUP BY origin, dest
ORDER BY avg_delay NULLS LAST, origin NULLS LAST, dest NULLS LAST
"""


def monthly_carrier_arrival_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay and count per calendar month and carrier over
    completed flights; a late row belongs to its own date's month."""
    rows = flights.where(completed()).select(
        month_start("flight_date").alias("month"), "carrier", "arr_delay"
    )
    return mean_delay(rows, ["month", "carrier"], "arr_delay", with_count=True).orderBy(
        *ascending("month"), *delay_order("carrier")
    )


MONTHLY_CARRIER_ARRIVAL_DELAY_SQL = """
SELECT CAST(date_trunc('month', flight_date) AS DATE) AS month, carrier,
       count(*) AS flights, avg(arr_delay) AS avg_delay
FROM flights WHERE cancelled = 0 AND diverted = 0
GROUP BY month, carrier
ORDER BY month NULLS LAST, avg_delay NULLS LAST, carrier NULLS LAST
"""


ON_TIME_MINUTES = 15


def carrier_on_time_share(flights: DataFrame) -> DataFrame:
    """Per calendar month and carrier, the share of completed flights with a
    known arrival delay that arrive less than 15 minutes late."""
    on_time = F.count_if(F.col("arr_delay") < ON_TIME_MINUTES)
    return (
        flights.where(completed() & F.col("arr_delay").isNotNull())
        .groupBy(month_start("flight_date").alias("month"), "carrier")
        .agg(F.count("*").alias("flights"), on_time.alias("on_time"))
        .withColumn("on_time_share", F.col("on_time") / F.col("flights"))
    )


CARRIER_ON_TIME_SHARE_SQL = """
SELECT CAST(date_trunc('month', flight_date) AS DATE) AS month, carrier, count(*) AS flights,
       count(*) FILTER (arr_delay < 15) AS on_time,
       count(*) FILTER (arr_delay < 15) / count(*) AS on_time_share
FROM flights WHERE cancelled = 0 AND diverted = 0 AND arr_delay IS NOT NULL
GROUP BY month, carrier
"""


def carrier_weekday_arrival_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay and count per carrier and weekday over completed
    flights, to compare carriers' weekly patterns."""
    rows = flights.where(completed()).select(
        "carrier", weekday_name("flight_date").alias("weekday"), "arr_delay"
    )
    return mean_delay(rows, ["carrier", "weekday"], "arr_delay", with_count=True).orderBy(
        *ascending("carrier", "weekday")
    )


CARRIER_WEEKDAY_ARRIVAL_DELAY_SQL = """
SELECT carrier, upper(dayname(flight_date)) AS weekday,
       count(*) AS flights, avg(arr_delay) AS avg_delay
FROM flights WHERE cancelled = 0 AND diverted = 0
GROUP BY carrier, weekday
ORDER BY carrier NULLS LAST, weekday NULLS LAST
"""

# --------------------------------------------------------------------------
# Top-k


def top_airports(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest airports with their 1-based rank; a prefix of
    `airport_traffic`."""
    return top_k(endpoint_counts(flights), traffic_order("airport"), k)


TOP_AIRPORTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY flights DESC, airport NULLS LAST) AS INTEGER) AS rank,
       airport, flights
FROM (""" + AIRPORT_TRAFFIC_SQL.replace("ORDER BY flights DESC, airport NULLS LAST", "") + """)
ORDER BY rank LIMIT 10
"""


def top_carriers(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k carriers with the lowest mean arrival delay over completed
    flights; a prefix of `carrier_arrival_delay`."""
    rows = flights.where(completed())
    return top_k(mean_delay(rows, ["carrier"], "arr_delay"), delay_order("carrier"), k)


TOP_CARRIERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_delay NULLS LAST, carrier NULLS LAST) AS INTEGER) AS rank,
       carrier, avg_delay
FROM (SELECT carrier, avg(arr_delay) AS avg_delay FROM flights
      WHERE cancelled = 0 AND diverted = 0 GROUP BY carrier)
ORDER BY rank LIMIT 10
"""


def top_carriers_by_origin(
    flights: DataFrame, k: int = 10, origins: Iterable[str] | None = DEFAULT_ORIGINS
) -> DataFrame:
    """Per listed origin, the k carriers with the lowest mean departure delay."""
    ranked = top_k_per_group(
        mean_departure_delay_by_origin(flights, "carrier", origins, False),
        ["origin"],
        delay_order("carrier"),
        k,
    )
    return ranked.select("origin", "rank", "carrier", "avg_delay").orderBy("origin", "rank")


TOP_CARRIERS_BY_ORIGIN_SQL = """
SELECT origin, rank, carrier, avg_delay FROM (
  SELECT origin, carrier, avg_delay,
         CAST(row_number() OVER (PARTITION BY origin ORDER BY avg_delay NULLS LAST, carrier NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT origin, carrier, avg(dep_delay) AS avg_delay FROM flights
        WHERE cancelled = 0 AND origin IN ('CMI', 'BWI', 'MIA', 'LAX', 'IAH', 'SFO')
        GROUP BY origin, carrier))
WHERE rank <= 10
ORDER BY origin, rank
"""


def top_destinations_by_origin(
    flights: DataFrame, k: int = 10, origins: Iterable[str] | None = DEFAULT_ORIGINS
) -> DataFrame:
    """Per listed origin, the k destinations with the lowest mean departure
    delay."""
    ranked = top_k_per_group(
        mean_departure_delay_by_origin(flights, "dest", origins, False), ["origin"], delay_order("dest"), k
    )
    return ranked.select("origin", "rank", "dest", "avg_delay").orderBy("origin", "rank")


TOP_DESTINATIONS_BY_ORIGIN_SQL = """
SELECT origin, rank, dest, avg_delay FROM (
  SELECT origin, dest, avg_delay,
         CAST(row_number() OVER (PARTITION BY origin ORDER BY avg_delay NULLS LAST, dest NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT origin, dest, avg(dep_delay) AS avg_delay FROM flights
        WHERE cancelled = 0 AND origin IN ('CMI', 'BWI', 'MIA', 'LAX', 'IAH', 'SFO')
        GROUP BY origin, dest))
WHERE rank <= 10
ORDER BY origin, rank
"""


def top_carriers_by_route(
    flights: DataFrame,
    k: int = 10,
    origins: Iterable[str] | None = DEFAULT_ROUTE_ORIGINS,
    dests: Iterable[str] | None = DEFAULT_ROUTE_DESTS,
) -> DataFrame:
    """Per route between the two lists, the k carriers with the lowest mean
    arrival delay."""
    ranked = top_k_per_group(
        mean_arrival_delay_by_route(flights, origins, dests, False),
        ["origin", "dest"],
        delay_order("carrier"),
        k,
    )
    return ranked.select("origin", "dest", "rank", "carrier", "avg_delay").orderBy(
        "origin", "dest", "rank"
    )


TOP_CARRIERS_BY_ROUTE_SQL = """
SELECT origin, dest, rank, carrier, avg_delay FROM (
  SELECT origin, dest, carrier, avg_delay,
         CAST(row_number() OVER (PARTITION BY origin, dest ORDER BY avg_delay NULLS LAST, carrier NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT origin, dest, carrier, avg(arr_delay) AS avg_delay FROM flights
        WHERE cancelled = 0 AND diverted = 0
          AND origin IN ('CMI', 'IND', 'DFW', 'LAX', 'JFK', 'ATL')
          AND dest IN ('ORD', 'CMH', 'IAH', 'SFO', 'LAX', 'PHX')
        GROUP BY origin, dest, carrier))
WHERE rank <= 10
ORDER BY origin, dest, rank
"""


def carriers_by_route_all_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """On every route flown, the k carriers with the lowest mean arrival
    delay over completed flights, with their flight counts."""
    ranked = top_k_per_group(
        mean_arrival_delay_by_route(flights, None, None, True),
        ["origin", "dest"],
        delay_order("carrier"),
        k,
    )
    return ranked.select("origin", "dest", "rank", "carrier", "flights", "avg_delay").orderBy(
        *ascending("origin", "dest"), "rank"
    )


CARRIERS_BY_ROUTE_ALL_ROUTES_SQL = """
SELECT origin, dest, rank, carrier, flights, avg_delay FROM (
  SELECT origin, dest, carrier, flights, avg_delay,
         CAST(row_number() OVER (PARTITION BY origin, dest ORDER BY avg_delay NULLS LAST, carrier NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT origin, dest, carrier, count(*) AS flights, avg(arr_delay) AS avg_delay FROM flights
        WHERE cancelled = 0 AND diverted = 0
        GROUP BY origin, dest, carrier))
WHERE rank <= 10
ORDER BY origin NULLS LAST, dest NULLS LAST, rank
"""

# --------------------------------------------------------------------------
# Rankings stored under a key of (entity group, average)


def carriers_by_origin_key_collapse(
    flights: DataFrame, origins: Iterable[str] = DEFAULT_ORIGINS
) -> DataFrame:
    """Carriers by origin keyed on (origin, avg_delay): carriers tied on an
    average collapse to the smallest carrier code, null last."""
    rows = mean_departure_delay_by_origin(flights, "carrier", origins, False)
    return collapse_to_key(rows, ["origin", "avg_delay"], "carrier").orderBy(*ascending("origin", "avg_delay"))


CARRIERS_BY_ORIGIN_KEY_COLLAPSE_SQL = """
SELECT origin, avg_delay, min(carrier) AS carrier FROM (""" + CARRIERS_BY_ORIGIN_SQL.split("ORDER BY")[0] + """)
GROUP BY origin, avg_delay
ORDER BY origin, avg_delay NULLS LAST
"""


def destinations_by_origin_key_collapse(
    flights: DataFrame, origins: Iterable[str] = DEFAULT_ORIGINS
) -> DataFrame:
    """Destinations by origin keyed on (origin, avg_delay): tied destinations
    collapse to the smallest code, null last."""
    rows = mean_departure_delay_by_origin(flights, "dest", origins, False)
    return collapse_to_key(rows, ["origin", "avg_delay"], "dest").orderBy(*ascending("origin", "avg_delay"))


DESTINATIONS_BY_ORIGIN_KEY_COLLAPSE_SQL = """
SELECT origin, avg_delay, min(dest) AS dest FROM (""" + DESTINATIONS_BY_ORIGIN_SQL.split("ORDER BY")[0] + """)
GROUP BY origin, avg_delay
ORDER BY origin, avg_delay NULLS LAST
"""


def carriers_by_route_key_collapse(
    flights: DataFrame,
    origins: Iterable[str] = DEFAULT_ROUTE_ORIGINS,
    dests: Iterable[str] = DEFAULT_ROUTE_DESTS,
) -> DataFrame:
    """Carriers by route keyed on (origin, dest, avg_delay): tied carriers on
    a route collapse to the smallest code, null last."""
    return collapse_to_key(
        mean_arrival_delay_by_route(flights, origins, dests, False), ["origin", "dest", "avg_delay"], "carrier"
    ).orderBy(*ascending("origin", "dest", "avg_delay"))


CARRIERS_BY_ROUTE_KEY_COLLAPSE_SQL = """
SELECT origin, dest, avg_delay, min(carrier) AS carrier FROM (""" + CARRIERS_BY_ROUTE_SQL.split("ORDER BY")[0] + """)
GROUP BY origin, dest, avg_delay
ORDER BY origin, dest, avg_delay NULLS LAST
"""

# --------------------------------------------------------------------------
# Profiles


def flights_exact_dedup(flights: DataFrame) -> DataFrame:
    """Distinct flight records with the number of copies of each."""
    return copies(flights, FLIGHT_COLUMNS)


FLIGHTS_EXACT_DEDUP_SQL = """
SELECT flight_date, carrier, flight_num, origin, dest, dep_time, dep_delay,
       arr_time, arr_delay, cancelled, diverted, count(*) AS copies
FROM flights
GROUP BY ALL
"""


def flights_null_profile(flights: DataFrame) -> DataFrame:
    """Rows and nulls per flight column, one row per column in schema order."""
    return null_profile(flights.select(*FLIGHT_COLUMNS), FLIGHT_COLUMNS)


FLIGHTS_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls FROM flights"
    for c in FLIGHT_COLUMNS
)


def cancellation_diversion_rates(flights: DataFrame) -> DataFrame:
    """Cancelled and diverted counts and rates per carrier."""
    return flag_rates(flights, ["carrier"]).orderBy(*ascending("carrier"))


CANCELLATION_DIVERSION_RATES_SQL = """
SELECT carrier, count(*) AS flights,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled,
       count(*) FILTER (WHERE diverted = 1) AS diverted,
       (count(*) FILTER (WHERE cancelled = 1)) / count(*) AS cancel_rate,
       (count(*) FILTER (WHERE diverted = 1)) / count(*) AS divert_rate
FROM flights GROUP BY carrier
ORDER BY carrier NULLS LAST
"""

# --------------------------------------------------------------------------
# Airports ranked by punctuality


def origin_departure_delay(flights: DataFrame) -> DataFrame:
    """Mean departure delay and flight count per origin airport over flights
    not cancelled, most punctual airport first."""
    rows = flights.where(not_cancelled())
    return mean_delay(rows, ["origin"], "dep_delay", with_count=True).orderBy(*delay_order("origin"))


ORIGIN_DEPARTURE_DELAY_SQL = """
SELECT origin, count(*) AS flights, avg(dep_delay) AS avg_delay
FROM flights WHERE cancelled = 0
GROUP BY origin
ORDER BY avg_delay NULLS LAST, origin NULLS LAST
"""


def destination_arrival_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay and completed-flight count per destination airport,
    most punctual airport first."""
    rows = flights.where(completed())
    return mean_delay(rows, ["dest"], "arr_delay", with_count=True).orderBy(*delay_order("dest"))


DESTINATION_ARRIVAL_DELAY_SQL = """
SELECT dest, count(*) AS flights, avg(arr_delay) AS avg_delay
FROM flights WHERE cancelled = 0 AND diverted = 0
GROUP BY dest
ORDER BY avg_delay NULLS LAST, dest NULLS LAST
"""


def airport_departure_hours(flights: DataFrame) -> DataFrame:
    """Departures per origin airport and hour of actual departure over
    flights not cancelled, ranked within each airport from its busiest hour
    (rank 1 is the peak; ties go to the earlier hour).  Flights without a
    valid departure time are left out."""
    rows = flights.where(not_cancelled()).select(
        "origin", departure_hour("dep_time").alias("dep_hour")
    ).where(F.col("dep_hour").isNotNull())
    counts = rows.groupBy("origin", "dep_hour").agg(F.count(F.lit(1)).alias("departures"))
    ranked = top_k_per_group(
        counts, ["origin"], [F.desc("departures"), F.asc("dep_hour")], None
    )
    return ranked.select("origin", "dep_hour", "departures", "rank").orderBy(*ascending("origin"), "rank")


AIRPORT_DEPARTURE_HOURS_SQL = """
SELECT origin, dep_hour, departures,
       CAST(row_number() OVER (PARTITION BY origin ORDER BY departures DESC, dep_hour) AS INTEGER) AS rank
FROM (
  SELECT origin, CAST((dep_time // 100) % 24 AS INTEGER) AS dep_hour, count(*) AS departures
  FROM flights
  WHERE cancelled = 0 AND dep_time BETWEEN 0 AND 2400 AND dep_time % 100 <= 59
  GROUP BY origin, dep_hour
)
ORDER BY origin NULLS LAST, rank
"""
