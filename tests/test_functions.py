"""Column functions on values made up to sit on the edges of their rules."""

from __future__ import annotations

import datetime as dt

from punctual.functions import departure_hour, member_name, month_start, output_name, weekday_name


def test_departure_hour_edges(spark):
    cases = {0: 0, 1: 0, 59: 0, 60: None, 100: 1, 959: 9, 1260: None, 2359: 23, 2400: 0, 2401: None,
             2460: None, 2500: None, -1: None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t int")
    got = {r.t: r.h for r in df.select("t", departure_hour("t").alias("h")).collect()}
    assert got == cases


def test_weekday_and_month(spark):
    days = [dt.date(2008, 1, 7), dt.date(2008, 2, 29), dt.date(2006, 12, 31), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [(r.w, r.m) for r in df.select(weekday_name("d").alias("w"), month_start("d").alias("m")).collect()]
    assert got == [("MONDAY", dt.date(2008, 1, 1)), ("FRIDAY", dt.date(2008, 2, 1)),
                   ("SUNDAY", dt.date(2006, 12, 1)), (None, None)]


def test_names(spark):
    df = spark.createDataFrame([("/a/b/x.zip.zip", 7), ("/a/README.txt", 12345)], "p string, i long")
    got = [(r.m, r.o) for r in df.select(member_name("p").alias("m"), output_name("i").alias("o")).collect()]
    assert got == [("x.csv.csv", "On_Time_Filtered_0007.csv"), ("README.txt", "On_Time_Filtered_12345.csv")]
