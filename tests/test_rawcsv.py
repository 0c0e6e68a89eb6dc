"""Raw CSV field splitting, typing and validation on lines made up for the
tests, checked against Python's csv module as a brute-force reader."""

from __future__ import annotations

import csv
import datetime as dt

from pyspark.sql import functions as F

from punctual.functions.rawcsv import csv_fields, field_at
from punctual.sources import raw as R

# Made-up records: quoted commas, doubled quotes, empty first and last
# fields, a lone quoted empty field.
TRICKY = [
    'a,"b, c",,"x""y"',
    ",,",
    ",a",
    "a,",
    '""',
    '"",""',
    "x",
    '"He said ""hi"", ok",z',
    ',"",',
    '"a""",b',
]


def wide_line(values: dict[int, str], width: int = 46) -> str:
    fields = [f"f{i}" for i in range(width)]
    for position in (5, 24, 25, 35, 36, 41, 43):
        fields[position] = ""
    fields[12] = '"Springfield, IL"'
    fields[14] = '"say ""hello"""'
    for position, value in values.items():
        fields[position] = value
    return ",".join(fields)


def test_fields_match_python_csv(spark):
    df = spark.createDataFrame([(line,) for line in TRICKY], "line string")
    got = df.select("line", F.transform(csv_fields("line"), lambda x: field_at(F.array(x), 0)).alias("f"))
    for row in got.collect():
        assert list(row.f) == next(csv.reader([row.line])), row.line


def lines_df(spark, lines):
    rows = [("/made/up/a.csv", 1, "header," * 45 + "h")]
    rows += [("/made/up/a.csv", i + 2, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no bigint, line string")


def test_typing_rules(spark):
    good = wide_line({5: "2008-01-07", 6: " aa ", 10: "0101", 11: "CMI", 17: "ORD",
                      24: "0705", 25: "-5.00", 35: "0810", 36: "10.00", 41: "0.00", 43: "0.00"})
    bad = wide_line({5: "2007-02-30", 6: "", 24: "7:05", 25: "n/a", 35: "", 36: "1e3", 41: "", 43: "x"})
    short = "2008,1,1,7,1,2008-01-07,AA,1,AA,N1"
    out = {r.line_no: r for r in R.raw_lines_ingest(lines_df(spark, [good, bad, short])).collect()}
    g = out[2]
    assert (g.flight_date, g.carrier, g.flight_num, g.dep_time, g.dep_delay, g.arr_time) == (
        dt.date(2008, 1, 7), " aa ", "0101", 705, -5.0, 810)
    b = out[3]
    assert b.flight_date is None and b.carrier is None and b.dep_time is None
    assert b.dep_delay is None and b.arr_delay is None and b.cancelled is None and b.diverted is None
    s = out[4]
    assert s.flight_date == dt.date(2008, 1, 7) and s.carrier == "AA" and s.origin is None


def test_projection_keeps_empty_and_nulls_missing(spark):
    line = wide_line({6: "", 11: '"O,R"'}) + ',"extra"'
    short = "a,b,c,d,e,2008-01-07,AA"
    out = {r.line_no: r for r in R.raw_field_projection(lines_df(spark, [line, short])).collect()}
    assert out[2].carrier == "" and out[2].origin == "O,R" and out[2].field_count == 47
    assert out[3].carrier == "AA" and out[3].flight_num is None and out[3].field_count == 7


def test_validation_statuses(spark, tmp_dir):
    ok = wide_line({5: "2008-01-07", 24: "0705", 25: "-5.00"})
    bad_date = wide_line({5: "2008-13-01"})
    bad_number = wide_line({36: "late"})
    short = "a,b,c"
    statuses, valid = R.validated_ingest(lines_df(spark, [ok, bad_date, bad_number, short, ok]), f"{tmp_dir}/q")
    got = {r.line_no: r.status for r in statuses.collect()}
    assert got == {2: "ok", 3: "bad_value", 4: "bad_value", 5: "short_row", 6: "ok"}
    assert sorted(r.line_no for r in valid.collect()) == [2, 6]
    quarantined = spark.read.parquet(f"{tmp_dir}/q").collect()
    assert sorted(r.line_no for r in quarantined) == [3, 4, 5]
    assert all(r.line for r in quarantined)


def test_header_dropped_and_repeats_kept(spark):
    line = wide_line({5: "2008-01-07"})
    out = R.raw_lines_ingest(lines_df(spark, [line, line])).collect()
    assert len(out) == 2 and {r.line_no for r in out} == {2, 3}


def test_read_raw_csv_drops_each_header(spark, tmp_dir):
    import os

    for name in ("m1.csv", "m2.csv"):
        with open(os.path.join(tmp_dir, name), "w") as fh:
            fh.write("h0,h1\n" + wide_line({5: "2008-01-07"}) + "\n" + wide_line({5: "2008-01-08"}) + "\n")
    lines = R.read_raw_csv(spark, tmp_dir)
    assert lines.count() == 4
    typed = R.raw_lines_ingest(lines).collect()
    assert sorted(str(r.flight_date) for r in typed) == ["2008-01-07", "2008-01-07", "2008-01-08", "2008-01-08"]


def test_splitting_round_trips_generated_records(spark):
    """Records of random fields (commas, quotes, spaces, empty fields),
    written by Python's csv writer, split back into the same fields."""
    import io

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    field = st.text(alphabet=['a', 'Z', '0', ',', '"', ' ', '-', '.'], max_size=6)
    record = st.lists(field, min_size=1, max_size=9)

    @settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(record, min_size=1, max_size=60))
    def check(records):
        lines = []
        for fields in records:
            buf = io.StringIO()
            csv.writer(buf, lineterminator="").writerow(fields)
            lines.append(buf.getvalue())
        df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
        got = df.select("i", F.transform(csv_fields("line"), lambda x: field_at(F.array(x), 0)).alias("f"))
        by_index = {r.i: list(r.f) for r in got.collect()}
        for i, fields in enumerate(records):
            expected = fields if lines[i] != "" else [""]
            assert by_index[i] == expected, (lines[i], by_index[i], fields)

    check()
