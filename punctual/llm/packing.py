"""Packing tokenised documents into sequences of bounded length.

Best-fit runs on sizes: pieces and the gaps of open sequences are ordered by
size, each piece goes to the smallest gap that holds it, pieces that want the
same gap are served by rank, and the changed gaps take part in the next step.
A size is a whole number up to the sequence length, so equal pieces and equal
gaps are matched in one step as counts, however many there are.  Ranks of
pieces among their equals then turn the counts back into places."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.llm.tables import stored
from punctual.llm.tokens import word_tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
SLOTS = "length long, rank_from long, rank_to long, first_sequence long, per_sequence long, first_offset long"


def tokenised_pieces(
    documents: DataFrame, tokenizer_path: str, most_tokens: int, id_col: str, text_col: str
) -> DataFrame:
    """One row per piece of a document, numbered among the equally long
    pieces of its task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        task = TaskContext.get().partitionId()
        seen = np.zeros(most_tokens + 1, np.int64)
        schema = pa.schema(
            [(n, pa.int32() if n in ("piece", "task") else pa.int64()) for n in (x.split()[0] for x in PIECES.split(", "))]
        )
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.texts(batch.column(1)), strict=True):
                for piece, start in enumerate(range(0, len(ids), most_tokens)):
                    part = ids[start : start + most_tokens]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.astype("<u4")), task, seen[len(part)]))
                    seen[len(part)] += 1
            columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(cut, PIECES)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Places for `counts[size]` pieces of every size, the largest first.

    Each result row says that the pieces of one size with ranks from
    `rank_from` up to `rank_to` fill sequences from `first_sequence` on,
    `per_sequence` side by side in each, starting at `first_offset`."""
    slots = []
    # Open sequences by gap: (how many, number of the first) for each group.
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    opened = 0
    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            at = bisect_left(sizes, size)
            if at < len(sizes):
                gap = sizes[at]
                many, first = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, many, first = capacity, -(-left // (capacity // size)), opened
                opened += many
            each = gap // size
            full = min(many, left // each)
            steps = [(first, full, each)] if full else []
            if full < many and left > full * each:
                steps.append((first + full, 1, left - full * each))
            used = 0
            for begin, n, per in steps:
                slots.append((size, rank, rank + n * per, begin, per, capacity - gap))
                rank, left, used = rank + n * per, left - n * per, used + n
                rest = gap - per * size
                if rest:
                    if rest not in gaps:
                        gaps[rest] = []
                        insort(sizes, rest)
                    gaps[rest].append((n, begin))
            if used < many:
                if gap not in gaps:
                    gaps[gap] = []
                    insort(sizes, gap)
                gaps[gap].append((many - used, first + used))
    return slots


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    most_tokens: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of every row of `documents`: `doc_id`, `piece`,
    `start` (ids of the document before it), `length`, `ids_crc32`,
    `sequence_id` and `offset` (its place in that sequence, without gaps).

    A document's ids end with id 1, so an empty or null text is one piece of
    one id.  Only documents longer than `most_tokens` are cut.  Repeated rows
    are packed each.  `tokenizer_path` is the vocabulary's file; by default
    it lies in the folder that TOKENIZER_DIR names."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = stored(tokenised_pieces(documents, path, most_tokens, id_col, text_col), "token-pieces")
    tasks = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, 0)
    tasks = stored(tasks.withColumn("before", F.sum("n").over(earlier) - F.col("n")), "piece-counts")
    # At most one count for each possible length.
    counts = {r["length"]: r["n"] for r in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = documents.sparkSession.createDataFrame(best_fit(counts, most_tokens), SLOTS)
    rank = F.col("nth") + F.col("before")
    nth = F.col("rank") - F.col("rank_from")
    return (
        pieces.join(tasks.drop("n"), ["length", "task"])
        .withColumn("rank", rank)
        .join(F.broadcast(slots), "length")
        .where((F.col("rank") >= F.col("rank_from")) & (F.col("rank") < F.col("rank_to")))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset"),
        )
    )
