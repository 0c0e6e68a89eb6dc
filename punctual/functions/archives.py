"""Names derived from archive file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from punctual.schema import COMPACT_OUTPUT_PREFIX


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def member_name(path: Column | str) -> Column:
    """Name of the CSV member an archive must hold: its base name with every
    '.zip' replaced by '.csv', case-sensitive, left to right."""
    return F.replace(base_name(path), F.lit(".zip"), F.lit(".csv"))


def walk_order_key(path: Column | str) -> Column:
    """Sort key giving depth-first walk order of a folder tree whose entries
    are visited byte-wise by name: the path's components as an array, which
    Spark compares element by element."""
    return F.split(_col(path), "/")


def output_name(walk_index: Column | str) -> Column:
    """Compact output name of the archive at a zero-based walk index."""
    return F.concat(F.lit(COMPACT_OUTPUT_PREFIX), F.format_string("%04d", _col(walk_index)), F.lit(".csv"))
