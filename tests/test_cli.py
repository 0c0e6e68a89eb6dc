"""The command-line runner."""

from __future__ import annotations

import os

from punctual.__main__ import available_jobs, main
from punctual.plans import analyses as A

from archive_tree import build_tree
from conftest import assert_same_rows
from golden import golden_flights


def test_every_job_is_listed():
    jobs = available_jobs()
    for name in ("airport_traffic", "carriers_by_route", "archive_ingest", "streaming_airport_traffic",
                 "airport_pagerank", "keyed_lookup_route"):
        assert name in jobs


def test_runs_a_job_to_parquet(spark, data_root, tmp_dir):
    out = os.path.join(tmp_dir, "traffic")
    main(["airport_traffic", os.path.join(data_root, "sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() > 0


def test_ranks_carriers_from_ingested_archives(spark, tmp_dir):
    tree, compact, ranking = (os.path.join(tmp_dir, name) for name in ("tree", "compact", "ranking"))
    build_tree(tree)
    main(["ingest_folder", tree, "--output", compact])
    main(["carrier_arrival_delay", compact, "--output", ranking])
    assert_same_rows(spark.read.parquet(ranking).collect(), A.carrier_arrival_delay(golden_flights(spark)).collect())
