"""Writers: single-file CSV reports, keyed tables, compact CSV and
month-partitioned Parquet."""
