"""Streaming queries fed in several files and micro-batches, stopped and
restarted part-way: the final tables must equal the batch analyses."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from punctual.jobs.streaming import (
    CARRIER_SCHEMA,
    DAILY_SCHEMA,
    ORIGIN_CARRIER_SCHEMA,
    TRAFFIC_SCHEMA,
    WEEKDAY_SCHEMA,
    run_upsert_aggregate,
)
from punctual.plans import analyses as A
from punctual.sources.raw import raw_lines_ingest
from punctual.sources.tables import read_flights
from punctual.streaming import queries as Q
from punctual.streaming.sinks import run_available

from conftest import assert_same_rows


def land(df, folder: str, parts: int) -> list[str]:
    """Write `df` as `parts` separate Parquet folders, one per arrival."""
    chunks = df.randomSplit([1.0] * parts, seed=7)
    names = []
    for i, chunk in enumerate(chunks):
        name = os.path.join(folder, f"part_{i:02d}")
        chunk.write.parquet(name)
        names.append(name)
    return names


@pytest.fixture(scope="module")
def flights(spark, data_root):
    return read_flights(spark, os.path.join(data_root, "odd")).cache()


CASES = [
    ("traffic", Q.airport_traffic, TRAFFIC_SCHEMA, ["airport"], A.airport_traffic),
    ("carrier", Q.carrier_arrival_delay, CARRIER_SCHEMA, ["carrier"], A.carrier_arrival_delay),
    ("weekday", Q.weekday_arrival_delay, WEEKDAY_SCHEMA, ["weekday"], A.weekday_arrival_delay),
    ("origin", Q.carriers_by_origin, ORIGIN_CARRIER_SCHEMA, ["origin", "carrier"], A.carriers_by_origin),
]


@pytest.mark.parametrize("label,query,schema,key,batch", CASES, ids=[c[0] for c in CASES])
def test_stream_with_restart_equals_batch(spark, tmp_dir, flights, label, query, schema, key, batch):
    staging = os.path.join(tmp_dir, "staging")
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    parts = land(flights, staging, 4)
    out = os.path.join(tmp_dir, "out")
    for step in (parts[:2], parts[2:]):
        for part in step:
            os.rename(part, os.path.join(landing, os.path.basename(part)))
        stream = Q.flight_stream(spark, landing + "/*", max_files_per_trigger=1)
        current = run_upsert_aggregate(query(stream), out, schema, key)
    assert_same_rows(current.collect(), batch(flights).collect())


def test_daily_traffic_counts_late_rows(spark, tmp_dir, flights):
    landing = os.path.join(tmp_dir, "landing")
    late_first = flights.orderBy("flight_date")
    land(late_first, landing, 3)
    stream = Q.flight_stream(spark, landing + "/*", max_files_per_trigger=1)
    got = run_upsert_aggregate(Q.daily_airport_traffic(stream), os.path.join(tmp_dir, "o"), DAILY_SCHEMA,
                               ["flight_date", "airport"])
    from punctual.operators.aggregates import endpoint_counts

    assert_same_rows(got.collect(), endpoint_counts(flights, "flight_date").collect())


def test_watermark_drops_only_late_records(spark, tmp_dir, flights):
    from pyspark.sql import functions as F

    landing = os.path.join(tmp_dir, "landing")
    recent = flights.where(F.col("flight_date") >= "2008-06-01")
    old = flights.where(F.col("flight_date") < "2007-01-01")
    first, second = recent.randomSplit([1.0, 1.0], seed=3)
    first.coalesce(1).write.parquet(os.path.join(landing, "a_recent"))
    second.coalesce(1).write.parquet(os.path.join(landing, "b_recent"))
    old.coalesce(1).write.parquet(os.path.join(landing, "c_old"))
    # Recent records arrive in two files, the old ones a minute later.  Spark
    # drops late records against the watermark of the batch before, so the
    # old file comes two batches after the first recent one.
    for folder, stamp in (("a_recent", 1_000_000_000), ("b_recent", 1_000_000_030), ("c_old", 1_000_000_060)):
        for name in os.listdir(os.path.join(landing, folder)):
            os.utime(os.path.join(landing, folder, name), (stamp, stamp))
    stream = Q.flight_stream(spark, landing + "/*", max_files_per_trigger=1)
    got = run_upsert_aggregate(Q.watermarked_daily_traffic(stream, "30 days"), os.path.join(tmp_dir, "o"),
                               DAILY_SCHEMA, ["flight_date", "airport"]).collect()
    days = {r.flight_date for r in got if r.flight_date is not None}
    assert days and min(days) >= dt.date(2008, 6, 1)


def test_raw_line_stream_is_exactly_once(spark, tmp_dir, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "ontime_lines.parquet"))
    staging = os.path.join(tmp_dir, "staging")
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    parts = land(lines, staging, 3)
    out = os.path.join(tmp_dir, "out")
    for step in (parts[:1], parts[1:]):
        for part in step:
            os.rename(part, os.path.join(landing, os.path.basename(part)))
        typed = Q.typed_lines(Q.line_stream(spark, landing + "/*"))
        run_available(typed.writeStream.format("parquet").option("path", f"{out}/data"), f"{out}/ck")
    assert_same_rows(spark.read.parquet(f"{out}/data").collect(), raw_lines_ingest(lines).collect())


def test_archive_stream_over_a_folder_tree_survives_restart(spark, tmp_dir):
    from archive_tree import build_tree
    from golden import GOLDEN_ROWS
    from punctual.streaming.ingest import ingest_archive_stream, streamed_report

    root = os.path.join(tmp_dir, "tree")
    out = os.path.join(tmp_dir, "out")
    build_tree(root, only={"2008/m01.zip", "2008/m03.zip", "notes.txt"})
    first = ingest_archive_stream(Q.archive_stream(spark, root), out).collect()
    assert len(first) == 7
    build_tree(root)
    # Rewriting files already seen must not make the stream read them again.
    second = ingest_archive_stream(Q.archive_stream(spark, root), out).collect()
    assert_same_rows([tuple(r)[1:] for r in second], GOLDEN_ROWS)
    report = {r.path.rsplit("/", 1)[-1]: r.status for r in streamed_report(spark, out).collect()}
    assert report == {"m01.zip": "ok", "m02.zip": "ok", "m03.zip": "bad_archive", "m04.zip": "missing_member",
                      "m05.zip": "empty", "m06.zip": "short_row", "notes.txt": "bad_archive"}


def test_keyed_upserts_hold_one_row_per_key(spark, tmp_dir, flights):
    from punctual.jobs.streaming import run_keyed_aggregate

    staging = os.path.join(tmp_dir, "staging")
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    parts = land(flights, staging, 4)
    out = os.path.join(tmp_dir, "out")
    for step in (parts[:1], parts[1:]):
        for part in step:
            os.rename(part, os.path.join(landing, os.path.basename(part)))
        stream = Q.flight_stream(spark, landing + "/*", max_files_per_trigger=1)
        table = run_keyed_aggregate(Q.carriers_by_origin(stream), out)
    rows = table.collect()
    assert len({(r.origin, r.carrier) for r in rows}) == len(rows)
    assert_same_rows(rows, A.carriers_by_origin(flights).collect())
    folders = {f for _, names, _ in os.walk(os.path.join(out, "table")) for f in names if f.startswith("origin=")}
    assert folders == {f"origin={o}" for o in {r.origin for r in rows}}


def test_upserts_are_bounded_and_survive_a_stop_at_any_point(spark, tmp_dir):
    from punctual.streaming.sinks import read_upserted, upsert_batches

    table = os.path.join(tmp_dir, "table")
    schema = "origin string, carrier string, avg_delay double"
    empty = spark.createDataFrame([], schema)
    key = ["origin", "carrier"]
    sink = upsert_batches(table, key, ["origin"], ["carrier"], snapshot_batches=3)
    want = {}

    def change(number):
        return {("A", f"c{number % 4}"): float(number), (None if number % 2 else "B", None): float(number)}

    def rows(changes):
        return spark.createDataFrame([(*k, v) for k, v in changes.items()], schema)

    def current():
        found = read_upserted(spark, table, empty.schema, key).collect()
        assert len({(r.origin, r.carrier) for r in found}) == len(found)
        return {(r.origin, r.carrier): r.avg_delay for r in found}

    assert current() == {}
    for number in range(11):
        sink(rows(change(number)), number)
        want |= change(number)
        assert current() == want
    changes, snapshots = (sorted(os.listdir(os.path.join(table, kind))) for kind in ("changes", "snapshots"))
    assert len(changes) <= 6 and len(snapshots) == 2
    # A batch and its snapshot stop half-way: neither is read, and the replay
    # by a new process completes both.
    for kind in ("changes", "snapshots"):
        rows({("A", "c0"): -1.0}).write.partitionBy("origin").parquet(f"{table}/{kind}/batch_id=11")
        os.remove(f"{table}/{kind}/batch_id=11/_SUCCESS")
    assert current() == want
    again = upsert_batches(table, key, ["origin"], ["carrier"], snapshot_batches=3)
    for _ in range(2):
        again(rows(change(11)), 11)
        assert current() == want | change(11)
