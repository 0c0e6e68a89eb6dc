"""Removing repeated passages of words by recompression.

A text is parsed in rounds.  Every round splits all symbols into left and right
ones by their names and joins each left symbol with a right one that follows,
under a name made of both names.  A name is a hash of what the symbol stands
for, so all tasks name equal runs of words alike, and equal passages get the
same symbols but for a few at their ends.  The symbols' borders are the places
at which passages are compared."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from punctual.llm.repeats import Parse, Sequences, covered, listed, plain_texts, repeated_windows, with_lists
from punctual.llm.words import Texts, mixed, run_hashes, text_blocks, words_of

PASSAGE_WORDS = 20
# After r rounds a symbol has at most 2**r words, and its borders depend on
# 2**(r - 1) words on either side.  Three rounds leave a border in the inner
# part of any 20 words.
ROUNDS = 3
MARGIN = 1 << ROUNDS - 1


def word_units(texts: Texts) -> Sequences:
    words = words_of(texts)
    return Sequences(words.hash, words.first)


def symbol_borders(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where symbols begin after all rounds, named by the words around."""
    start, name = np.arange(len(units)), units
    for number in range(ROUNDS):
        left = (mixed(name + np.uint64(number)) >> np.uint64(63)).astype(bool)
        joins = np.flatnonzero(left[:-1] & ~left[1:])
        name = name.copy()
        name[joins] = mixed(name[joins] * np.uint64(3) + mixed(name[joins + 1]))
        start, name = np.delete(start, joins + 1), np.delete(name, joins + 1)
    start = start[(start >= MARGIN) & (start <= len(units) - MARGIN)]
    return start, run_hashes(units, start - MARGIN, start + MARGIN)


PASSAGES = Parse(PASSAGE_WORDS, MARGIN, word_units, symbol_borders)


def without_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `documents`: `doc_id`, `n_words`, `n_removed`,
    `kept_sha256` and `kept_text`, the kept words joined by one space.

    Every word is removed that lies in a run of 20 words which also starts
    earlier, in a document of a smaller id or before in the same one.  A null
    text has no words.  Ids must be unique and not null."""
    texts = plain_texts(documents, id_col, text_col)
    marked = with_lists(texts, repeated_windows(texts, PASSAGES, keep_first=True))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words = words_of(block)
                own = batch.slice(block.rows.start, len(block.rows))
                text, start, n = listed(own.column(2), own.column(3))
                gone = covered(words.first[text] + start, n, PASSAGE_WORDS, len(words.hash))
                before = np.concatenate([[0], np.cumsum(gone)])
                removed = before[words.first[1:]] - before[words.first[:-1]]
                kept = kept_words(block, words.start, words.end, words.first, gone)
                yield pa.RecordBatch.from_arrays(
                    [
                        own.column(0),
                        pa.array(np.diff(words.first)),
                        pa.array(removed),
                        pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
                        pa.array(kept, pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
                )

    return marked.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def kept_words(
    block: Texts, start: np.ndarray, end: np.ndarray, first: np.ndarray, gone: np.ndarray
) -> list[bytes]:
    """Each text's kept words, joined by one space."""
    data = block.data.tobytes()
    out = []
    for i in range(len(first) - 1):
        own = slice(first[i], first[i + 1])
        if not gone[own].any():
            out.append(b" ".join(data[block.begin[i] : block.end[i]].split()))
            continue
        kept = ~gone[own]
        edge = np.diff(np.concatenate([[False], kept, [False]]).astype(np.int8))
        runs = zip(start[own][np.flatnonzero(edge == 1)].tolist(), end[own][np.flatnonzero(edge == -1) - 1].tolist())
        out.append(b" ".join(word for a, b in runs for word in data[a:b].split()))
    return out
