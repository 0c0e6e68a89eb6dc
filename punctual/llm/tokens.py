"""Token ids of whole texts, each distinct word tokenised once.

The vocabulary is a BPE with word ends: white space only separates words and
letters are lower-cased, so a text's ids are its words' ids in a row.  Plain
words go through `tiktoken` with the same merges, everything unusual through
`tokenizers`; both give the ids that `tokenizers` gives for the whole text."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from punctual.llm.words import spans, text_blocks, words_of

PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Characters that lower-case alike everywhere and need no composition.
PLAIN = regex.compile(r"[!-~¡-ÿ]*")
PLAIN_WORDS = regex.compile(r"[ -~¡-ÿ]*")
WORD_END = "</w>"
SLOT_BITS = 20
# Remembered ids, at most; then the memory starts anew.
MOST_IDS = 6_000_000


def byte_of_letter() -> dict[str, int]:
    """Byte-level BPE writes each byte as a printable letter: the printable
    ones as themselves, the others as the letters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Ids of words, remembered in a table of fixed size by word hash."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        letters = byte_of_letter()
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        # A part's end is the byte 0 after it.  Ids rise in merge order.
        ranks = {}
        for token, number in vocabulary.items():
            text = token.removesuffix(WORD_END)
            if all(c in letters for c in text):
                ranks[bytes(letters[c] for c in text) + b"\0" * (text != token)] = number
        self.plain = tiktoken.Encoding(
            "words", pat_str=r"[^\x00 ]+\x00| ", mergeable_ranks=ranks, special_tokens={}
        )
        self.space = ranks[b" "]
        self.clear()

    def clear(self) -> None:
        """Forget all words but number 0, which stands for a text's end."""
        self.key = np.zeros(1 << SLOT_BITS, np.uint64)
        self.value = np.zeros(1 << SLOT_BITS, np.int64)
        self.ids = np.ones(1, np.uint32)
        self.start, self.length = np.zeros(1, np.int64), np.ones(1, np.int64)

    def plain_ids(self, joined: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain words, which single spaces part, and their counts."""
        flat = np.array(self.plain.encode_ordinary(PARTS.sub("\\g<0>\0", joined.lower())), np.uint32)
        gaps = np.flatnonzero(flat == self.space)
        return np.delete(flat, gaps), np.diff(gaps, prepend=-1, append=len(flat)) - 1

    def learn(self, joined: str) -> None:
        """Append the ids of new words, which single spaces part."""
        if PLAIN_WORDS.fullmatch(joined):
            flat, length = self.plain_ids(joined)
        else:
            words = np.array(joined.split(" "), object)
            plain = np.array([bool(PLAIN.fullmatch(w)) for w in words])
            coded = [x.ids for x in self.whole.encode_batch(words[~plain].tolist(), add_special_tokens=False)]
            flat, length = np.array([i for ids in coded for i in ids], np.uint32), np.zeros(len(words), np.int64)
            length[~plain] = [len(ids) for ids in coded]
            start = np.zeros(len(words), np.int64)
            start[~plain] = np.cumsum(length[~plain]) - length[~plain]
            if plain.any():
                more, length[plain] = self.plain_ids(" ".join(words[plain]))
                start[plain] = len(flat) + np.cumsum(length[plain]) - length[plain]
                flat = np.concatenate([flat, more])
            flat = flat[spans(start, length)]
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(length) - length])
        self.length = np.concatenate([self.length, length])
        self.ids = np.concatenate([self.ids, flat])

    def texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in order, with the closing id 1."""
        for block in text_blocks(column):
            if len(self.ids) > MOST_IDS:
                self.clear()
            words = words_of(block)
            slot = words.hash >> np.uint64(64 - SLOT_BITS)
            number = self.value[slot]
            new = np.flatnonzero(self.key[slot] != words.hash)
            if len(new):
                hashes, example, which = np.unique(words.hash[new], return_index=True, return_inverse=True)
                number[new] = len(self.start) + which
                self.key[hashes >> np.uint64(64 - SLOT_BITS)] = hashes
                self.value[hashes >> np.uint64(64 - SLOT_BITS)] = len(self.start) + np.arange(len(hashes))
                begin, size = words.start[new[example]], words.end[new[example]] - words.start[new[example]]
                joined = np.append(block.data, np.uint8(32))[
                    np.insert(spans(begin, size), np.cumsum(size)[:-1], len(block.data))
                ]
                self.learn(joined.tobytes().decode())
            number = np.insert(number, words.first[1:], 0)
            length = self.length[number]
            ids = self.ids[spans(self.start[number], length)]
            ends = np.cumsum(length)[words.first[1:] + np.arange(len(block.rows))]
            begin = 0
            for end in ends.tolist():
                yield ids[begin:end]
                begin = end


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker."""
    return WordTokenizer(path)
