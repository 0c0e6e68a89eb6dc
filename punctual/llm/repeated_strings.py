"""Removing long strings that occur more than once, by prefix-free parsing.

A hash of the last few bytes, rolling over the text, triggers the end of a
phrase wherever it takes certain values.  Equal strings are cut into equal
phrases, wherever they stand, so phrase ends are the places at which strings
are compared; the dictionary of different contents is all that is compared
byte by byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from punctual.llm.repeats import Parse, Sequences, covered, listed, plain_texts, repeated_windows, with_lists
from punctual.llm.words import EVERY_BYTE, Texts, run_hashes, spans, text_blocks

STRING_BYTES = 400
TRIGGER_BYTES = 8
# One in so many places ends a phrase.
PHRASE_BYTES = 16
MARGIN = 130


def byte_units(texts: Texts) -> Sequences:
    return Sequences(EVERY_BYTE[texts.data], np.append(texts.begin, len(texts.data)))


def phrase_ends(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases end, named by the bytes around.  Text that repeats a few
    bytes may lack triggers; where there is none within reach of a place, the
    place itself counts as an end."""
    if len(units) < 2 * MARGIN:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    low = units.astype(np.uint32)
    rolled = low[: len(low) - TRIGGER_BYTES + 1].copy()
    for i in range(1, TRIGGER_BYTES):
        rolled *= np.uint32(0x01000193)
        rolled += low[i : len(low) - TRIGGER_BYTES + 1 + i]
    end = np.flatnonzero(rolled >> np.uint32(16) & np.uint32(PHRASE_BYTES - 1) == 0) + TRIGGER_BYTES
    after = np.append(0, end) + MARGIN - TRIGGER_BYTES + 1
    bare = np.maximum(np.append(end, len(units) + MARGIN) - MARGIN - after, 0)
    if bare.any():
        end = np.union1d(end, spans(after, bare))
    end = end[(end >= MARGIN) & (end <= len(units) - MARGIN)]
    return end, run_hashes(units, end - MARGIN, end + MARGIN)


STRINGS = Parse(STRING_BYTES, MARGIN, byte_units, phrase_ends)


def without_repeated_strings(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `documents`: `doc_id`, `n_bytes`, `n_removed`,
    `n_spans` (runs removed), `kept_sha256` and `kept` (the bytes left).

    Every byte of the UTF-8 text is removed that lies in a string of 400 bytes
    which starts anywhere else too, copies of it included.  Strings never cross
    documents, and a null text is empty.  Ids must be unique and not null."""
    texts = plain_texts(documents, id_col, text_col)
    marked = with_lists(texts, repeated_windows(texts, STRINGS, keep_first=False))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                own = batch.slice(block.rows.start, len(block.rows))
                text, start, n = listed(own.column(2), own.column(3))
                gone = covered(block.begin[text] + start, n, STRING_BYTES, len(block.data))
                before = np.concatenate([[0], np.cumsum(gone)])
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                edge = block.begin[block.begin < block.end]
                begins[edge] = gone[edge]
                runs = np.concatenate([[0], np.cumsum(begins)])
                kept = [block.data[a:b][~gone[a:b]].tobytes() for a, b in zip(block.begin, block.end, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        own.column(0),
                        pa.array(block.end - block.begin),
                        pa.array(before[block.end] - before[block.begin]),
                        pa.array(runs[block.end] - runs[block.begin]),
                        pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
                        pa.array(kept, pa.binary()),
                    ],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
                )

    return marked.mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
