"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers encode every whole text.  Where a token that starts with a
space begins at the same byte in both, the text is cut; what lies between two
cuts is a window, mostly one word.  A window's alignment depends on its token
ids alone, so it is worked out once for each pair of id sequences and looked
up from then on.

How often two ids are linked is counted over the corpus.  The counts of the
most frequent pairs, a bounded number, are broadcast; links of other pairs meet
theirs in a shuffle."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.llm.tables import stored
from punctual.llm.words import spans, text_blocks

BYTE_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
# How the byte-level vocabulary parts a text before merging.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = 32
# Windows remembered in a worker, at most; then the memory starts anew.
MOST_WINDOWS = 1_000_000
# Pairs of ids whose counts are broadcast, at most.
MOST_PAIRS = 2_000_000


class Vocabulary:
    """The bytes of every token, and which tokens start with a space."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.spaced = np.array([t[:1] == b" " for t in tokens])

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return self.bytes[spans(self.start[ids], self.length[ids])]


class Windows:
    """Alignments of windows, by their token ids under both vocabularies."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, BYTE_FILE), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.byte_level = tiktoken.Encoding("bytes", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
        self.a = Vocabulary(sorted(ranks, key=ranks.get))
        self.b = Vocabulary([self.piece_bytes(i) for i in range(self.pieces.vocab_size())])
        self.clear()

    def piece_bytes(self, number: int) -> bytes:
        piece = self.pieces.id_to_piece(number)
        return bytes([int(piece[1:-1], 16)]) if self.pieces.is_byte(number) else piece.replace("▁", " ").encode()

    def clear(self) -> None:
        self.number: dict[tuple[bytes, bytes], int] = {}
        self.groups = np.zeros(0, np.int64)
        self.links, self.first, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.written: list[bytes] = []

    def learn(self, a: np.ndarray, b: np.ndarray, a_count: np.ndarray, b_count: np.ndarray) -> None:
        """Align new windows: ids `a` and `b` in a row, and how many of them
        each window has."""
        a_end, b_end = np.cumsum(self.a.length[a]), np.cumsum(self.b.length[b])
        # A token overlaps those that end after its start and start before its end.
        first = np.searchsorted(b_end, a_end - self.a.length[a], "right")
        last = np.searchsorted(b_end - self.b.length[b], a_end, "left")
        links = b[spans(first, last - first)].astype(np.int64) * len(self.a.length) + np.repeat(a, last - first)
        a_close, b_close = np.isin(a_end, b_end), np.isin(b_end, a_end)
        # Each window ends a group in both.
        a_top, b_top = np.cumsum(a_count), np.cumsum(b_count)
        closed = np.concatenate([[0], np.cumsum(a_close)])
        groups = closed[a_top] - closed[a_top - a_count]
        a_cut, b_cut = np.flatnonzero(a_close) + 1, np.flatnonzero(b_close) + 1
        a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
        i = k = 0
        parts = []
        for j, m in zip(a_cut.tolist(), b_cut.tolist()):
            parts.append(",".join(a_text[i:j]) + "|" + ",".join(b_text[k:m]))
            i, k = j, m
        i = 0
        for j in np.cumsum(groups).tolist():
            self.written.append(";".join(parts[i:j]).encode())
            i = j
        held = np.concatenate([[0], np.cumsum(last - first)])
        size = held[a_top] - held[a_top - a_count]
        self.first = np.concatenate([self.first, len(self.links) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.links = np.concatenate([self.links, links])
        self.groups = np.concatenate([self.groups, groups])

    def encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Both token sequences of all texts in a row, and each text's counts:
        none where either's bytes differ from the text's after a space."""
        found = []
        for ids, vocabulary in (
            ([self.byte_level.encode_ordinary(" " + t) if t else [] for t in texts], self.a),
            (self.pieces.encode(texts, num_threads=1), self.b),
        ):
            count = np.array([len(i) for i in ids], np.int64)
            found.append((np.fromiter((i for text in ids for i in text), np.uint16, count.sum()), count, vocabulary))
        good = np.array([bool(t) for t in texts])
        starts = [np.cumsum(count) - count for _, count, _ in found]
        for i, text in enumerate(texts):
            expected = np.frombuffer((" " + text).encode(), np.uint8)
            for (ids, count, vocabulary), start in zip(found, starts):
                good[i] = good[i] and np.array_equal(vocabulary.joined(ids[start[i] : start[i] + count[i]]), expected)
        (a, a_count, _), (b, b_count, _) = found
        a, b = a[np.repeat(good, a_count)], b[np.repeat(good, b_count)]
        return a, b, a_count * good, b_count * good

    def align(self, texts: list[str]) -> tuple[list[np.ndarray], list[bytes], np.ndarray, np.ndarray]:
        """For all texts: the counts of both tokens, groups and links, the
        groups written out, the linked pairs of ids and the text of each."""
        if len(self.number) > MOST_WINDOWS:
            self.clear()
        a, b, a_count, b_count = self.encoded(texts)
        a_start = np.cumsum(self.a.length[a]) - self.a.length[a]
        b_start = np.cumsum(self.b.length[b]) - self.b.length[b]
        cuts = np.intersect1d(a_start[self.a.spaced[a]], b_start[self.b.spaced[b]], assume_unique=True)
        a_cut = np.append(np.searchsorted(a_start, cuts), len(a))
        b_cut = np.append(np.searchsorted(b_start, cuts), len(b))
        a_ids, b_ids = a.tobytes(), b.tobytes()
        a_byte, b_byte = (a_cut * a.itemsize).tolist(), (b_cut * b.itemsize).tolist()
        known, number = len(self.number), self.number
        windows = np.fromiter(
            (
                number.setdefault((a_ids[i:j], b_ids[k:m]), len(number))
                for i, j, k, m in zip(a_byte, a_byte[1:], b_byte, b_byte[1:])
            ),
            np.int64,
            len(cuts),
        )
        if len(number) > known:
            _, new = np.unique(np.where(windows >= known, windows, known - 1), return_index=True)
            new = new[windows[new] >= known]
            a_new, b_new = np.diff(a_cut)[new], np.diff(b_cut)[new]
            self.learn(a[spans(a_cut[new], a_new)], b[spans(b_cut[new], b_new)], a_new, b_new)
        # A text's first token starts with a space, so texts are cut apart.
        edge = np.searchsorted(a_cut[:-1], np.concatenate([[0], np.cumsum(a_count)]))
        numbers = windows.tolist()
        written = [b";".join([self.written[n] for n in numbers[i:j]]) for i, j in zip(edge.tolist(), edge[1:].tolist())]
        size = self.size[windows]
        text_of = np.repeat(np.arange(len(texts)), np.diff(edge))
        measures = [
            a_count,
            b_count,
            np.bincount(text_of, self.groups[windows], len(texts)).astype(np.int64),
            np.bincount(text_of, size, len(texts)).astype(np.int64),
        ]
        return measures, written, self.links[spans(self.first[windows], size)], np.repeat(text_of, size)


@lru_cache(maxsize=1)
def windows_of(folder: str) -> Windows:
    """One memory of windows for each Python worker."""
    return Windows(folder)


ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<int>, times array<int>"
)


def aligned_texts(documents: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `documents`: how many tokens, groups and links it
    has, a digest of its groups, and its linked pairs of ids with how often
    each is linked.  A pair is the second id times the first vocabulary's size
    plus the first id.  `folder` holds both vocabularies on every worker."""
    names = [column.split()[0] for column in ALIGNED.split(", ")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = windows_of(folder or os.environ["TOKENIZER_DIR"])
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                rows = batch.slice(block.rows.start, len(block.rows))
                texts = [t or "" for t in rows.column(1).to_pylist()]
                measures, written, links, text_of = memory.align(texts)
                found, times = np.unique(text_of << 32 | links, return_counts=True)
                edge = pa.array(np.searchsorted(found, np.arange(len(texts) + 1) << 32), pa.int32())
                digests = [hashlib.sha256(w).hexdigest() if w else "" for w in written]
                lists = [(found & 0xFFFFFFFF).astype(np.int32), times.astype(np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        *(pa.array(m) for m in measures),
                        pa.array(digests, pa.string()),
                        *(pa.ListArray.from_arrays(edge, pa.array(values)) for values in lists),
                    ],
                    names=names,
                )

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame, first_ids: int) -> DataFrame:
    """`pair`, its `count` over the corpus, and whether no other pair of the
    same second id is linked more often (`best`)."""
    pairs = aligned.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair"))
    counts = stored(pairs.agg(F.sum("times").alias("count")), "pair-counts")
    second = F.floor(F.col("pair") / first_ids).alias("second")
    highest = counts.groupBy(second).agg(F.max("count").alias("highest"))
    return counts.withColumn("second", second).join(highest, "second").select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best")
    )


def token_alignment(
    documents: DataFrame,
    folder: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_pairs: int = MOST_PAIRS,
) -> DataFrame:
    """One row per row of `documents`: `doc_id`, `n_a`, `n_b`, `n_groups`,
    `n_links`, `n_best` (links to the id that the second id is linked with most
    often, ties included), `count_sum` (the counts of all links' pairs) and
    `groups_sha256`.

    A text that is null or empty, or that a vocabulary does not give back
    byte by byte, has no tokens.  Repeated rows all count."""
    spark = documents.sparkSession
    aligned = stored(
        aligned_texts(documents, folder, id_col, text_col).withColumn("row", F.monotonically_increasing_id()), "aligned-texts"
    )
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_FILE), "rb") as file:
        first_ids = sum(1 for _ in file)
    counts = stored(pair_counts(aligned, first_ids), "pair-ranks")
    size = F.floor(F.log2("count")).cast("int")
    least, room = 64, most_pairs
    for power, pairs in sorted(counts.groupBy(size).count().collect(), reverse=True):
        room -= pairs
        if room < 0:
            break
        least = power
    frequent = counts.where(size >= least).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast([frequent[c].to_numpy() for c in ("pair", "count", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = shared.value
        for batch in batches:
            lists, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            pairs = lists.flatten().to_numpy()
            text_of = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            rare = known[place] != pairs if len(known) else np.ones(len(pairs), bool)
            here, text = place[~rare], text_of[~rare]
            n_best, count_sum = np.zeros(len(lists), np.int64), np.zeros(len(lists), np.int64)
            np.add.at(n_best, text, times[~rare] * best[here])
            np.add.at(count_sum, text, times[~rare] * count[here])
            edge = pa.array(np.searchsorted(text_of[rare], np.arange(len(lists) + 1)), pa.int32())
            left = [pa.ListArray.from_arrays(edge, pa.array(values[rare])) for values in (pairs, times)]
            kept = [batch.column(c) for c in KEPT]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(n_best), pa.array(count_sum), *left], names=[*KEPT, "n_best", "count_sum", "pairs", "times"]
            )

    found = aligned.mapInArrow(
        look_up,
        "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "n_best long, count_sum long, pairs array<int>, times array<int>",
    )
    if counts.where(size < least).isEmpty():
        return found.drop("row", "pairs", "times")
    found = stored(found, "frequent-links")
    others = (
        found.select("row", F.inline(F.arrays_zip("pairs", "times")))
        .join(counts.where(size < least), F.col("pairs") == F.col("pair"))
        .groupBy("row")
        .agg(
            F.sum(F.col("times") * F.col("best").cast("int")).alias("more_best"),
            F.sum(F.col("times") * F.col("count")).alias("more_count"),
        )
    )
    return found.join(others, "row", "left").select(
        *KEPT[1:],
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"),
    )


KEPT = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
