"""Runnable jobs.  Each takes a SparkSession and a data folder holding the
Parquet tables (flights, ontime_lines, ontime_archives) and returns a
DataFrame; jobs that publish files write them under the session's shared
checkpoint folder."""
