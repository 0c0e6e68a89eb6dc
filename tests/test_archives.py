"""Archive ingest on archive trees made up for the tests: nested folders,
a corrupt file, a missing member, an empty member, short records and extra
members; plus a brute-force check on the archive table of the test data."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import uuid
import zipfile

import pytest
from pyspark.sql import functions as F

from punctual.plans import ingest as I
from punctual.schema import FLIGHT_COLUMNS, RAW_POSITIONS
from punctual.sources import archives as AR

from archive_tree import HEADER, build_tree, member_text, zip_bytes
from conftest import assert_same_rows
from golden import GOLDEN_ROWS


@pytest.fixture()
def tree(tmp_dir):
    """The made-up archive tree."""
    root = os.path.join(tmp_dir, "tree")
    build_tree(root)
    return root


def test_ingest_tree_gives_golden_rows(spark, tree, tmp_dir):
    archives = AR.scan_archives(spark, tree)
    records = I.ingest_archives(archives, os.path.join(tmp_dir, "out"))
    assert_same_rows([tuple(r)[1:] for r in records.collect()], GOLDEN_ROWS)


def test_report_statuses(spark, tree):
    archives = AR.scan_archives(spark, tree)
    report = {r.path.split("/tree/")[1]: (r.status, r.rows, r.short_rows)
              for r in AR.archive_report(AR.archive_lines(archives)).collect()}
    assert report == {
        "2008/m01.zip": ("ok", 7, 0),
        "2008/late/m02.zip": ("ok", 7, 0),
        "2008/m03.zip": ("bad_archive", 0, 0),
        "2008/m04.zip": ("missing_member", 0, 0),
        "2008/m05.zip": ("empty", 0, 0),
        "2008/m06.zip": ("short_row", 0, 1),
        "notes.txt": ("bad_archive", 0, 0),
    }


def test_every_file_of_a_tree_is_listed(spark, tmp_dir):
    """Empty files and names that Spark's own file sources pass over."""
    root = os.path.join(tmp_dir, "_tree")
    archive = zip_bytes({"_x.csv": member_text(GOLDEN_ROWS[:2])})
    hidden = zip_bytes({".y.csv": member_text(GOLDEN_ROWS[2:3])})
    files = {"_x.zip": archive, "2008/.y.zip": hidden, "2008/_late/z 1%.zip": b"no archive", "2008/empty.zip": b"",
             "2008/year=2008/a.txt": b"text", "_y=1/b.txt": b"more text", "2008/_metadata": b"x"}
    for name, content in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "wb") as file:
            file.write(content)
    archives = AR.scan_archives(spark, root)
    found = {r.path.split("/_tree/")[1]: (bytes(r.content), r.length) for r in archives.collect()}
    assert found == {name: (content, len(content)) for name, content in files.items()}
    times = {r.modification_time for r in archives.select("modification_time").collect()}
    assert max(times) - min(times) < dt.timedelta(minutes=5) and None not in times
    assert [r.walk_index for r in AR.archive_output_index(archives).orderBy("walk_index").collect()] == list(range(7))
    records = I.ingest_archives(archives, os.path.join(tmp_dir, "out"))
    assert_same_rows([tuple(r)[1:] for r in records.collect()], GOLDEN_ROWS[:3])
    report = {r.path.split("/_tree/")[1]: r.status for r in I.ingest_report(spark, os.path.join(tmp_dir, "out")).collect()}
    assert set(report) == set(files) and report["_x.zip"] == "ok" and report["2008/empty.zip"] == "bad_archive"


def test_walk_order_interleaves_folders(spark):
    paths = ["/r/b/x.zip", "/r/a.zip", "/r/late.zip", "/r/late/m.zip", "/r/m.zip", "/r/README.txt"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = [(r.path, r.walk_index, r.output_name) for r in AR.archive_output_index(df).orderBy("walk_index").collect()]
    assert [p for p, _, _ in got] == ["/r/README.txt", "/r/a.zip", "/r/b/x.zip", "/r/late/m.zip", "/r/late.zip", "/r/m.zip"]
    assert got[0][2] == "On_Time_Filtered_0000.csv" and got[5][1] == 5


def test_member_names(spark):
    df = spark.createDataFrame([("/a/x.zip.zip",), ("/a/README.txt",), ("/a/b.ZIP",)], "path string")
    got = {r.path: r.member_name for r in AR.archive_member_names(df).collect()}
    assert got == {"/a/x.zip.zip": "x.csv.csv", "/a/README.txt": "README.txt", "/a/b.ZIP": "b.ZIP"}


def test_outputs_are_one_headerless_file_per_usable_archive(spark, tree, tmp_dir):
    out = os.path.join(tmp_dir, "out")
    I.ingest_archives(AR.scan_archives(spark, tree), out)
    folders = sorted(f for f in os.listdir(os.path.join(out, "data")) if f.startswith("output_name="))
    assert len(folders) == 2
    for folder in folders:
        parts = [f for f in os.listdir(os.path.join(out, "data", folder)) if f.endswith(".csv")]
        assert len(parts) == 1
        with open(os.path.join(out, "data", folder, parts[0])) as fh:
            first = next(csv.reader(fh))
        assert len(first) == 11


def test_resume_after_interruption_equals_one_run(spark, tree, tmp_dir):
    archives = AR.scan_archives(spark, tree)
    whole = I.ingest_archives(archives, os.path.join(tmp_dir, "whole")).collect()
    out = os.path.join(tmp_dir, "resumed")
    I.resume_ingest(archives, out, select=F.col("path").endswith("m01.zip"))
    index = AR.archive_output_index(archives)
    # A partial output with no manifest row, as a crash would leave it.
    m02 = index.where(F.col("path").endswith("m02.zip")).first()["output_name"]
    partial = spark.createDataFrame([GOLDEN_ROWS[7]], "flight_date date, carrier string, flight_num string, origin string, dest string, dep_time int, dep_delay double, arr_time int, arr_delay double, cancelled double, diverted double")
    partial.withColumn("output_name", F.lit(m02)).write.mode("append").partitionBy("output_name").csv(f"{out}/data")
    # A stale output under the name of a file that yields no records.
    m03 = index.where(F.col("path").endswith("m03.zip")).first()["output_name"]
    partial.withColumn("output_name", F.lit(m03)).write.mode("append").partitionBy("output_name").csv(f"{out}/data")
    first = I.resume_ingest(archives, out).collect()
    again = I.resume_ingest(archives, out).collect()
    assert_same_rows(first, whole)
    assert_same_rows(again, whole)
    report = {r.path.split("/tree/")[1]: r.status for r in I.ingest_report(spark, out).collect()}
    assert len(report) == 7 and report["2008/m03.zip"] == "bad_archive"


def test_incremental_replaces_rewritten_archives(spark, tree, tmp_dir):
    archives = AR.scan_archives(spark, tree).withColumn(
        "modification_time", F.lit(dt.datetime(2008, 6, 1)).cast("timestamp_ntz")
    )
    out = os.path.join(tmp_dir, "inc")
    first = I.incremental_ingest(archives, out, until="2008-12-31 00:00:00")
    assert first.count() == 14
    # m01.zip is rewritten later with two rows only; a new archive arrives.
    rewritten = spark.createDataFrame(
        [
            (archives.where(F.col("path").endswith("m01.zip")).first()["path"], dt.datetime(2009, 2, 1), 0,
             zip_bytes({"m01.csv": member_text(GOLDEN_ROWS[:2])})),
            ("file:/made/up/2009/m09.zip", dt.datetime(2009, 2, 2), 0,
             zip_bytes({"m09.csv": member_text(GOLDEN_ROWS[2:3])})),
        ],
        "path string, modification_time timestamp_ntz, length bigint, content binary",
    )
    merged = I.incremental_ingest(rewritten, out).collect()
    assert_same_rows([tuple(r)[1:] for r in merged], GOLDEN_ROWS[:2] + GOLDEN_ROWS[7:] + GOLDEN_ROWS[2:3])
    assert I.high_water(spark, out) == dt.datetime(2009, 2, 2)
    nothing_new = I.incremental_ingest(rewritten, out).collect()
    assert_same_rows(nothing_new, merged)


def brute_force_ingest(rows):
    """Reference decoder in plain Python: zipfile plus the csv module."""
    out = []
    for path, content in rows:
        name = path.rsplit("/", 1)[-1].replace(".zip", ".csv")
        try:
            zf = zipfile.ZipFile(io.BytesIO(content or b""))
            if name not in zf.namelist():
                continue
            text = zf.read(name).decode("utf-8")
        except Exception:
            continue
        for i, line in enumerate(text.split("\n")):
            if i == 0 or not line:
                continue
            fields = next(csv.reader([line]))
            if len(fields) >= 44:
                out.append((path, *[fields[p] for p in RAW_POSITIONS]))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_table_matches_brute_force(spark, data_root, scale):
    archives = spark.read.parquet(os.path.join(data_root, scale, "ontime_archives.parquet"))
    expected = brute_force_ingest([(r.path, r.content) for r in archives.select("path", "content").collect()])
    got = AR.archive_records(AR.archive_lines(archives, partitions=4))
    text = got.select("path", *[F.col(c).cast("string") for c in FLIGHT_COLUMNS]).collect()
    assert len(text) == len(expected)
    assert sorted(r.path for r in text) == sorted(r[0] for r in expected)
    def blank(value):
        return value if value else None

    want = sorted((r[0], blank(r[1]), blank(r[2]), blank(r[3]), blank(r[4]), blank(r[5])) for r in expected)
    have = sorted((r.path, r.flight_date, r.carrier, r.flight_num, r.origin, r.dest) for r in text)
    assert have == want


def brute_force_report(rows):
    """Per-file status and counts in plain Python: zipfile plus csv."""
    out = {}
    for path, content in rows:
        name = path.rsplit("/", 1)[-1].replace(".zip", ".csv")
        try:
            zf = zipfile.ZipFile(io.BytesIO(content or b""))
            names = zf.namelist()
            text = zf.read(name).decode("utf-8") if name in names else None
        except Exception:
            out[path] = ("bad_archive", 0, 0)
            continue
        if text is None:
            out[path] = ("missing_member", 0, 0)
            continue
        widths = [len(next(csv.reader([line]))) for line in text.split("\n")[1:] if line.rstrip("\r")]
        kept = sum(w >= 44 for w in widths)
        short = len(widths) - kept
        status = "empty" if not widths else ("short_row" if kept == 0 else "ok")
        out[path] = (status, kept, short)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_matches_brute_force(spark, data_root, scale):
    archives = spark.read.parquet(os.path.join(data_root, scale, "ontime_archives.parquet"))
    expected = brute_force_report([(r.path, r.content) for r in archives.select("path", "content").collect()])
    got = {r.path: (r.status, r.rows, r.short_rows) for r in AR.archive_report(AR.archive_lines(archives)).collect()}
    assert got == expected


def test_chain_publishes_all_six_outputs(spark, tree, tmp_dir):
    from punctual.plans import analyses as A
    from punctual.plans.chain import archives_to_ranking

    from golden import golden_flights

    summary = {r.output: (r.kind, r.rows) for r in archives_to_ranking(AR.scan_archives(spark, tree), f"{tmp_dir}/run").collect()}
    flights = golden_flights(spark)
    assert summary == {
        "airport_traffic": ("report", A.airport_traffic(flights).count()),
        "carrier_arrival_delay": ("report", A.carrier_arrival_delay(flights).count()),
        "weekday_arrival_delay": ("report", A.weekday_arrival_delay(flights).count()),
        "carriers_by_origin": ("keyed", A.carriers_by_origin(flights).count()),
        "destinations_by_origin": ("keyed", A.destinations_by_origin(flights).count()),
        "carriers_by_route": ("keyed", A.carriers_by_route(flights).count()),
    }


def test_ingest_follows_a_changing_tree(spark, tmp_dir):
    root = os.path.join(tmp_dir, "tree")
    names = ["2008/m01.zip", "2008/m05.zip", "2008/m06.zip"]
    build_tree(root, only=names)
    full, resumed = os.path.join(tmp_dir, "full"), os.path.join(tmp_dir, "resumed")

    def check():
        archives = AR.scan_archives(spark, root)
        fresh = I.ingest_archives(archives, os.path.join(tmp_dir, f"fresh-{uuid.uuid4().hex}")).collect()
        assert_same_rows(I.ingest_archives(archives, full).collect(), fresh)
        assert_same_rows(I.resume_ingest(archives, resumed).collect(), fresh)
        return fresh

    first = check()
    # A file before the others moves their output names.
    build_tree(root, only=["2008/late/m02.zip"])
    added = check()
    assert len(added) > len(first)
    # A file gets new content under its old path.
    with open(os.path.join(root, "2008/m01.zip"), "wb") as file:
        file.write(zip_bytes({"m01.csv": member_text(GOLDEN_ROWS[:1])}))
    assert len(check()) == len(added) - 6
    # A file that is no longer in the tree is no longer in the result.
    without = AR.scan_archives(spark, root).where(~F.col("path").endswith("m02.zip"))
    assert len(I.resume_ingest(without, resumed).collect()) == 1
