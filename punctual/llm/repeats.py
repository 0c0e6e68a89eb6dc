"""Finding all windows of a fixed length that a corpus repeats.

Texts are sequences of units (words or bytes).  A parse of the text names
places by the content around them, so equal windows hold equal places.  Of the
places inside a window, the one with the least name is the window's key:
neighbouring windows mostly share theirs and form a group.  Spark then works on
few rows, one for each group:

1. groups whose key occurs nowhere else hold nothing repeated and are dropped;
2. groups of equal content repeat each other in full, all but one are settled;
3. the windows of what is left, one group for each content, are compared one by
   one.

Counts and first occurrences are aggregated before each shuffle, so a passage
that a third of all documents share is no burden for a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.llm.tables import BROADCAST_ROWS, release, stored
from punctual.llm.words import Texts, run_hashes, spans, text_blocks

GROUPS = "doc_id long, key long, content long, start long, n long, again boolean"


@dataclass
class Sequences:
    """Texts as `units` in a row, text i being first[i] up to first[i + 1]."""

    units: np.ndarray
    first: np.ndarray


@dataclass(frozen=True)
class Parse:
    """How texts become units and named places.

    `places` gives for a block's units the places and their names; a name
    depends on the `margin` units on either side of its place only."""

    window: int
    margin: int
    units: Callable[[Texts], Sequences]
    places: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass
class Groups:
    """Runs of `n` windows that share a key; `start` counts units of the
    block.  `again` marks keys that a text holds at several places."""

    text: np.ndarray
    start: np.ndarray
    n: np.ndarray
    key: np.ndarray
    again: np.ndarray


def least_in(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of values[low:high] for many ranges, none of them empty."""
    level = np.frexp(np.maximum(high - low, 1).astype(np.float64))[1] - 1
    out = np.empty(len(low), values.dtype)
    table = values
    for k in range(int(level.max(initial=0)) + 1):
        if k:
            half = 1 << k - 1
            table = np.minimum(table[:-half], table[half:])
        at = np.flatnonzero(level == k)
        out[at] = np.minimum(table[low[at]], table[high[at] - (1 << k)])
    return out


def window_groups(texts: Sequences, parse: Parse) -> Groups:
    n = np.maximum(np.diff(texts.first) - parse.window + 1, 0)
    begin, end = texts.first[:-1][n > 0], (texts.first[:-1] + n)[n > 0]
    place, name = parse.places(texts.units)
    near, far = parse.margin, parse.window - parse.margin
    # The places inside a window change where one leaves or enters it.
    start = np.unique(np.concatenate([begin, place - near + 1, place - far]))
    text = np.searchsorted(end, start, "right")
    inside = text < len(begin)
    start, text = start[inside], text[inside]
    inside = start >= begin[text]
    start, text = start[inside], text[inside]
    stop = np.minimum(np.append(start[1:], np.iinfo(np.int64).max), end[text])
    low, high = np.searchsorted(place, start + near), np.searchsorted(place, start + far, "right")
    # Windows without a place are named by their whole content.
    bare = low == high
    alone = spans(start[bare], (stop - start)[bare])
    start = np.concatenate([start[~bare], alone])
    stop = np.concatenate([stop[~bare], alone + 1])
    own = run_hashes(texts.units, alone, alone + parse.window) if len(alone) else np.zeros(0, np.uint64)
    key = np.concatenate([least_in(name, low[~bare], high[~bare]), own])
    order = np.argsort(start, kind="stable")
    start, stop, key = start[order], stop[order], key[order]
    text = np.searchsorted(end, start, "right")
    new = np.ones(len(start), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    size = np.diff(np.append(at, len(start)))
    start, stop, key = start[at], stop[at + size - 1], key[at]
    # Places of the same name near each other: the group may repeat itself.
    order = np.argsort(name, kind="stable")
    same = (name[order][1:] == name[order][:-1]) & (np.diff(place[order]) < parse.window)
    twice = np.unique(name[order][1:][same])
    again = np.isin(key, twice) if len(twice) else np.zeros(len(key), bool)
    rows = np.flatnonzero(n > 0)[text[at]]
    return Groups(rows, start, stop - start, key, again)


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def find_groups(texts: DataFrame, parse: Parse) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                own = parse.units(block)
                found = window_groups(own, parse)
                if not len(found.start):
                    continue
                content = run_hashes(own.units, found.start, found.start + found.n + parse.window - 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(block.rows.start + found.text)),
                        signed(found.key),
                        signed(content),
                        pa.array(found.start - own.first[found.text]),
                        pa.array(found.n),
                        pa.array(found.again),
                    ],
                    names=[x.split()[0] for x in GROUPS.split(", ")],
                )

    return texts.mapInArrow(find, GROUPS)


def with_lists(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """Each text with the `start` and `n` of its `rows`, a stored table, as
    two lists.  Few rows are brought to the texts; many meet them in a
    shuffle."""
    lists = rows.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    lists = lists.select("id", "runs.start", "runs.n")
    if rows.count() <= BROADCAST_ROWS:
        lists = F.broadcast(lists)
    return texts.join(lists, texts["doc_id"] == lists["id"], "left").drop("id")


def joined_runs(runs: DataFrame) -> DataFrame:
    """Runs of windows (`doc_id`, `start`, `n`) that touch, joined to one."""
    earlier = Window.partitionBy("doc_id").orderBy("start", "n")
    reached = F.max(F.col("start") + F.col("n")).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > F.col("reached"), F.lit(True)).cast("int")
    return (
        runs.withColumn("reached", reached)
        .withColumn("run", F.sum(begins).over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), (F.max(F.col("start") + F.col("n")) - F.min("start")).alias("n"))
        .drop("run")
    )


def window_rows(texts: DataFrame, parse: Parse) -> DataFrame:
    """`hash`, `doc_id` and `start` of every listed window."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                own = parse.units(block)
                part = batch.slice(block.rows.start, len(block.rows))
                text, start, n = listed(part.column(2), part.column(3))
                begin = own.first[text]
                at = spans(begin + start, n)
                yield pa.RecordBatch.from_arrays(
                    [
                        signed(run_hashes(own.units, at, at + parse.window)),
                        part.column(0).take(pa.array(np.repeat(text, n))),
                        pa.array(at - np.repeat(begin, n)),
                    ],
                    names=["hash", "doc_id", "start"],
                )

    return texts.where("start IS NOT NULL").mapInArrow(rows, "hash long, doc_id long, start long")


def listed(start: pa.Array, n: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two columns of lists as flat arrays, with the row of each entry."""
    size = start.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = (c.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in (start, n))
    return np.repeat(np.arange(len(size)), size), *flat


def repeated_windows(texts: DataFrame, parse: Parse, keep_first: bool) -> DataFrame:
    """`doc_id`, `start` and `n`: runs of n windows that occur elsewhere too,
    or with `keep_first` that occur earlier (in a document of a smaller id, or
    before in the same one).  `texts` has the columns `doc_id` and `text`."""
    every = stored(find_groups(texts, parse), "window-groups")
    keys = every.groupBy("key").agg((F.count("*") + F.max(F.col("again").cast("int"))).alias("n")).where("n > 1")
    # The keys grow with the corpus: they meet the groups in a shuffle, of any size.
    groups = stored(every.join(keys.select("key").hint("merge"), "key"), "repeated-groups")
    release(every)
    place = F.struct("doc_id", "start")
    contents = stored(
        groups.groupBy("key", "content").agg(
            F.min(place).alias("first"), F.count("*").alias("copies"), F.max("n").alias("n"), F.max("again").alias("again")
        ),
        "group-contents",
    )
    copied = contents.where("copies > 1").select("key", "content", "first")
    whole = groups.join(copied, ["key", "content"])
    if keep_first:
        whole = whole.where(place != F.col("first"))
    # Windows of different contents under one key, and of one that may repeat
    # itself, are compared one by one.
    several = contents.groupBy("key").agg((F.count("*") + F.max(F.col("again").cast("int"))).alias("n")).where("n > 1")
    compared = contents.join(several.select("key"), "key").select("first.doc_id", "first.start", "n")
    compared = stored(compared, "compared-groups")
    windows = stored(window_rows(with_lists(texts, compared), parse), "windows")
    same = windows.groupBy("hash").agg(F.count("*").alias("copies"), F.min(place).alias("first")).where("copies > 1")
    single = windows.join(same.drop("copies"), "hash")
    if keep_first:
        single = single.where(place != F.col("first"))
    single = single.select("doc_id", "start", F.lit(1).cast("long").alias("n"))
    repeats = stored(joined_runs(whole.select("doc_id", "start", "n").unionByName(single)), "repeats")
    release(groups, contents, compared, windows)
    return repeats


def covered(start: np.ndarray, n: np.ndarray, window: int, size: int) -> np.ndarray:
    """Which of `size` units lie in one of the windows of the given runs."""
    edge = np.bincount(start, minlength=size + 1) - np.bincount(start + n + window - 1, minlength=size + 1)
    return np.cumsum(edge[:size]) > 0


def plain_texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text: Column = F.coalesce(F.col(text_col), F.lit(""))
    return documents.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
