"""Analysis jobs over the flight table of a data folder.

Each job reads `<data_dir>/flights.parquet` with the fixed flight schema and
returns the analysis as a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctual.operators import effects
from punctual.operators.ranking import delay_order
from punctual.plans import aircraft, connections, routes
from punctual.plans import analyses as A
from punctual.session import checkpoint_root
from punctual.sources.tables import read_flights, read_table


def completed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights neither cancelled nor diverted, rows unchanged."""
    return A.completed_flights(read_flights(spark, data_dir))


def not_cancelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights not cancelled, diverted ones included, rows unchanged."""
    return A.not_cancelled_flights(read_flights(spark, data_dir))


def flights_from_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights departing from any listed airport, rows unchanged."""
    return A.flights_from_airports(read_flights(spark, data_dir))


def flights_between_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose origin is in one list and destination in the other."""
    return A.flights_between_airports(read_flights(spark, data_dir))


def flight_weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct flight date with its upper-case weekday name."""
    return A.flight_weekday_name(read_flights(spark, data_dir))


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures plus arrivals per airport over every reported flight, busiest first."""
    return A.airport_traffic(read_flights(spark, data_dir))


def airport_traffic_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport traffic written as SQL over the registered `ontime` view, in
    its counts-union-sum form."""
    from punctual.sources.tables import register_flights

    register_flights(read_flights(spark, data_dir), "ontime")
    return spark.sql(
        """
        SELECT airport, CAST(SUM(n) AS BIGINT) AS flights FROM (
          SELECT origin AS airport, COUNT(origin) AS n FROM ontime GROUP BY origin
          UNION ALL
          SELECT dest AS airport, COUNT(dest) AS n FROM ontime GROUP BY dest
        ) GROUP BY airport
        ORDER BY flights DESC, airport ASC NULLS LAST
        """
    )


def airport_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per airport as origin and as destination, the two partial counts whose sum is the
    airport traffic."""
    return A.airport_flight_counts(read_flights(spark, data_dir))


def route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per (origin, dest) route over every reported flight."""
    return A.route_traffic(read_flights(spark, data_dir))


def monthly_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures plus arrivals per calendar month and airport."""
    return A.monthly_airport_traffic(read_flights(spark, data_dir))


def carrier_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per carrier over completed flights, most punctual first."""
    return A.carrier_arrival_delay(read_flights(spark, data_dir))


def weekday_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday ranking; also printed to the console.

    The ranking (at most eight rows) is checkpointed once, so printing it
    and returning it do not scan the flights twice."""
    checkpoint_root(spark)
    result = A.weekday_arrival_delay(read_flights(spark, data_dir)).checkpoint()
    result.show(truncate=False)
    return result.orderBy(*delay_order("weekday"))


def carrier_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay and flight count per carrier over flights not cancelled, across every
    origin."""
    return A.carrier_departure_delay(read_flights(spark, data_dir))


def departure_hour_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay per hour of actual departure over flights not cancelled; invalid clock
    times form a null hour."""
    return A.departure_hour_delay(read_flights(spark, data_dir))


def carriers_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay per (origin, carrier) over flights not cancelled, ranked within each
    origin."""
    return A.carriers_by_origin(read_flights(spark, data_dir))


def destinations_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay per (origin, dest) over flights not cancelled, ranked within each
    origin."""
    return A.destinations_by_origin(read_flights(spark, data_dir))


def carriers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per (origin, dest, carrier) over completed flights on routes between the
    two lists, ranked within each route."""
    return A.carriers_by_route(read_flights(spark, data_dir))


def carriers_by_origin_all_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay and flight count per carrier at every origin airport."""
    return A.carriers_by_origin(read_flights(spark, data_dir), None, with_count=True)


def destinations_by_origin_all_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay and flight count per destination from every origin airport."""
    return A.destinations_by_origin(read_flights(spark, data_dir), None, with_count=True)


def carriers_by_route_all_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """On every route flown, the k carriers with the lowest mean arrival delay over completed
    flights, with their flight counts."""
    return A.carriers_by_route_all_routes(read_flights(spark, data_dir))


def route_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay and completed-flight count per (origin, dest)."""
    return A.route_arrival_delay(read_flights(spark, data_dir))


def carrier_on_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each carrier's completed flights per month that arrive less than 15 minutes late."""
    return A.carrier_on_time_share(read_flights(spark, data_dir))


def monthly_carrier_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay and count per calendar month and carrier over completed flights; a late
    row belongs to its own date's month."""
    return A.monthly_carrier_arrival_delay(read_flights(spark, data_dir))


def carrier_weekday_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay and count per carrier and weekday over completed flights, to compare
    carriers' weekly patterns."""
    return A.carrier_weekday_arrival_delay(read_flights(spark, data_dir))


def top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k busiest airports with their 1-based rank; a prefix of `airport_traffic`."""
    return A.top_airports(read_flights(spark, data_dir))


def top_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k carriers with the lowest mean arrival delay over completed flights; a prefix of
    `carrier_arrival_delay`."""
    return A.top_carriers(read_flights(spark, data_dir))


def top_carriers_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed origin, the k carriers with the lowest mean departure delay."""
    return A.top_carriers_by_origin(read_flights(spark, data_dir))


def top_destinations_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed origin, the k destinations with the lowest mean departure delay."""
    return A.top_destinations_by_origin(read_flights(spark, data_dir))


def top_carriers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route between the two lists, the k carriers with the lowest mean arrival delay."""
    return A.top_carriers_by_route(read_flights(spark, data_dir))


def carriers_by_origin_key_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers by origin keyed on (origin, avg_delay): carriers tied on an average collapse to the
    smallest carrier code, null last."""
    return A.carriers_by_origin_key_collapse(read_flights(spark, data_dir))


def destinations_by_origin_key_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destinations by origin keyed on (origin, avg_delay): tied destinations collapse to the
    smallest code, null last."""
    return A.destinations_by_origin_key_collapse(read_flights(spark, data_dir))


def carriers_by_route_key_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers by route keyed on (origin, dest, avg_delay): tied carriers on a route collapse to
    the smallest code, null last."""
    return A.carriers_by_route_key_collapse(read_flights(spark, data_dir))


def flights_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flight records with the number of copies of each."""
    return A.flights_exact_dedup(read_flights(spark, data_dir))


def flights_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and nulls per flight column, one row per column in schema order."""
    return A.flights_null_profile(read_flights(spark, data_dir))


def cancellation_diversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled and diverted counts and rates per carrier."""
    return A.cancellation_diversion_rates(read_flights(spark, data_dir))


def origin_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay and flight count per origin airport over flights not cancelled, most
    punctual airport first."""
    return A.origin_departure_delay(read_flights(spark, data_dir))


def destination_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay and completed-flight count per destination airport, most punctual airport
    first."""
    return A.destination_arrival_delay(read_flights(spark, data_dir))


def airport_departure_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per origin airport and hour of day, each airport's busiest hour ranked first."""
    return A.airport_departure_hours(read_flights(spark, data_dir))


def delay_propagation_by_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the inbound arrival delay each aircraft's next departure still carries."""
    return aircraft.delay_propagation_by_tail(read_table(spark, data_dir, "aircraft_legs"))


def best_two_leg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least delayed trip with a stopover for every day between the listed airports."""
    return routes.best_two_leg_trips(read_flights(spark, data_dir))


def route_service_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of unbroken monthly service of every carrier on every route."""
    return routes.route_service_periods(read_flights(spark, data_dir))


def delay_chain_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports ranked by the delay that starts there and that aircraft carry through their day."""
    return aircraft.delay_chain_airports(read_table(spark, data_dir, "aircraft_legs"))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned connections at every airport, and how many cancellations and delays broke."""
    return connections.missed_connections(read_table(spark, data_dir, "aircraft_legs"))


def daily_earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest arrival at every airport that each day's flights reach from the listed origins."""
    return connections.daily_earliest_arrivals(read_table(spark, data_dir, "aircraft_legs"))


def delay_by_carrier_and_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay of carriers, origins and destinations, each adjusted for the other two."""
    return effects.delay_by_carrier_and_airport(read_flights(spark, data_dir))
