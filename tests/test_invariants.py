"""Laws the results must obey on the test tables, independent of any
expected output: sums, prefixes, restrictions and independence from the
input's partitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from punctual.plans import analyses as A
from punctual.schema import DEFAULT_ORIGINS
from punctual.sources.tables import read_flights


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def flights(request, spark, data_root):
    return read_flights(spark, os.path.join(data_root, request.param))


def test_traffic_sums_to_non_null_endpoints(flights):
    total = A.airport_traffic(flights).agg(F.sum("flights")).first()[0]
    endpoints = flights.agg(F.count("origin") + F.count("dest")).first()[0]
    assert total == endpoints


def test_role_counts_add_up_to_traffic(flights):
    roles = A.airport_flight_counts(flights).groupBy("airport").agg(F.sum("flights").alias("f"))
    traffic = A.airport_traffic(flights)
    assert sorted(map(tuple, roles.collect()), key=repr) == sorted(map(tuple, traffic.collect()), key=repr)


def test_top_k_is_prefix_of_ranking(flights):
    full = [tuple(r) for r in A.airport_traffic(flights).collect()]
    top = [tuple(r)[1:] for r in A.top_airports(flights, 10).collect()]
    assert top == full[:10]
    carriers = [tuple(r) for r in A.carrier_arrival_delay(flights).collect()]
    assert [tuple(r)[1:] for r in A.top_carriers(flights, 5).collect()] == carriers[:5]


def test_copies_sum_to_rows(flights):
    assert A.flights_exact_dedup(flights).agg(F.sum("copies")).first()[0] == flights.count()


def test_route_traffic_sums_to_rows(flights):
    assert A.route_traffic(flights).agg(F.sum("flights")).first()[0] == flights.count()


def test_all_airports_restricted_equals_listed(flights):
    wide = A.carriers_by_origin(flights, None, with_count=True).where(F.col("origin").isin(list(DEFAULT_ORIGINS)))
    narrow = A.carriers_by_origin(flights)
    assert sorted(map(tuple, wide.drop("flights").collect()), key=repr) == sorted(
        map(tuple, narrow.collect()), key=repr)


def test_monthly_traffic_sums_to_traffic(flights):
    monthly = A.monthly_airport_traffic(flights).groupBy("airport").agg(F.sum("flights").alias("flights"))
    assert sorted(map(tuple, monthly.collect()), key=repr) == sorted(
        map(tuple, A.airport_traffic(flights).collect()), key=repr)


def test_results_do_not_depend_on_partitioning(flights):
    scattered = flights.repartition(7)
    for fn in (A.airport_traffic, A.carriers_by_route, A.weekday_arrival_delay):
        assert [tuple(r) for r in fn(flights).collect()] == [tuple(r) for r in fn(scattered).collect()]
