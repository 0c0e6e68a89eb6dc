"""Every analysis, raw-line and naming job against its reference SQL,
evaluated by DuckDB over the same Parquet tables: at the smallest scale
and on the copy of the tables with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from punctual.jobs import analyses as J
from punctual.jobs import ingest as JI
from punctual.jobs import network as JN
from punctual.jobs import publish as JP
from punctual.operators import graph
from punctual.plans import aircraft, cleaning, connections, routes
from punctual.plans import analyses as A
from punctual.plans import publish as P
from punctual.sinks import compact, partitioned
from punctual.sources import archives, raw

from conftest import assert_same_rows, duck

ANALYSES = [
    "completed_flights", "not_cancelled_flights", "flights_from_airports", "flights_between_airports",
    "flight_weekday_name", "airport_traffic", "airport_flight_counts", "route_traffic",
    "monthly_airport_traffic", "carrier_arrival_delay", "weekday_arrival_delay", "carrier_departure_delay",
    "departure_hour_delay", "carriers_by_origin", "destinations_by_origin", "carriers_by_route",
    "carriers_by_origin_all_airports", "destinations_by_origin_all_airports", "carriers_by_route_all_routes",
    "route_arrival_delay", "monthly_carrier_arrival_delay", "carrier_weekday_arrival_delay", "top_airports",
    "top_carriers", "top_carriers_by_origin", "top_destinations_by_origin", "top_carriers_by_route",
    "carriers_by_origin_key_collapse", "destinations_by_origin_key_collapse", "carriers_by_route_key_collapse",
    "flights_exact_dedup", "flights_null_profile", "cancellation_diversion_rates",
    "origin_departure_delay", "destination_arrival_delay", "airport_departure_hours",
]

OTHERS = [
    (J.delay_propagation_by_tail, aircraft.DELAY_PROPAGATION_BY_TAIL_SQL, False),
    (J.delay_chain_airports, aircraft.DELAY_CHAIN_AIRPORTS_SQL, True),
    (J.missed_connections, connections.MISSED_CONNECTIONS_SQL, False),
    (J.route_service_periods, routes.ROUTE_SERVICE_PERIODS_SQL, False),
    (JI.clean_flight_table, cleaning.CLEAN_FLIGHT_TABLE_SQL, False),
    (J.carrier_on_time_share, A.CARRIER_ON_TIME_SHARE_SQL, False),
    (J.airport_traffic_sql, A.AIRPORT_TRAFFIC_SQL, True),
    (JI.raw_field_projection, raw.RAW_FIELD_PROJECTION_SQL, False),
    (JI.raw_lines_ingest, raw.RAW_LINES_INGEST_SQL, False),
    (JI.raw_record_validation, raw.RAW_RECORD_VALIDATION_SQL, False),
    (JI.archive_member_name, archives.ARCHIVE_MEMBER_NAME_SQL, False),
    (JI.archive_output_index, archives.ARCHIVE_OUTPUT_INDEX_SQL, True),
    (JI.compact_csv_roundtrip, compact.COMPACT_CSV_ROUNDTRIP_SQL, False),
    (JI.flights_partitioned_write, partitioned.FLIGHTS_PARTITIONED_WRITE_SQL, False),
    (JP.airport_traffic_report, A.AIRPORT_TRAFFIC_SQL, True),
    (JP.carrier_delay_report, A.CARRIER_ARRIVAL_DELAY_SQL, True),
    (JP.weekday_delay_report, A.WEEKDAY_ARRIVAL_DELAY_SQL, True),
    (JP.keyed_carriers_by_origin, A.CARRIERS_BY_ORIGIN_SQL, False),
    (JP.keyed_destinations_by_origin, A.DESTINATIONS_BY_ORIGIN_SQL, False),
    (JP.keyed_carriers_by_route, A.CARRIERS_BY_ROUTE_SQL, False),
    (JP.keyed_lookup_origin, P.KEYED_LOOKUP_ORIGIN_SQL, True),
    (JP.keyed_lookup_route, P.KEYED_LOOKUP_ROUTE_SQL, True),
    (JN.airport_reachability, graph.AIRPORT_REACHABILITY_SQL, True),
    (JN.route_network_components, graph.ROUTE_NETWORK_COMPONENTS_SQL, True),
]

SCALES = ["sf0.001", "odd"]


def sql_name(name: str) -> str:
    return name.upper() + "_SQL"


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_matches_reference_sql(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    got = getattr(J, name)(spark, data_dir).collect()
    expected = duck(data_dir).sql(getattr(A, sql_name(name))).fetchall()
    ordered = name not in ("flights_exact_dedup", "completed_flights", "not_cancelled_flights",
                           "flights_from_airports", "flights_between_airports")
    assert_same_rows(got, expected, ordered=ordered)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql,ordered", OTHERS, ids=[j.__name__ for j, _, _ in OTHERS])
def test_job_matches_reference_sql(spark, data_root, scale, job, sql, ordered):
    data_dir = os.path.join(data_root, scale)
    got = job(spark, data_dir).collect()
    expected = duck(data_dir).sql(sql).fetchall()
    assert_same_rows(got, expected, ordered=ordered)
