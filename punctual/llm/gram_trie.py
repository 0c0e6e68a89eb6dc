"""A range of a word-pair model as a compact two-level trie.

The first level holds contexts as an increasing sequence of 64-bit hashes, the
second the words that follow each of them, as increasing 32-bit hashes within
their context.  Contexts, and the places where their followers begin, are
Elias-Fano sequences: low bytes in full, high parts as gaps in a row of bits.
Probabilities are kept as steps on a logarithmic scale.  All levels are flat
arrays that are searched in place."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Steps of a probability's logarithm to base 2 (an error of 4 % at most).
STEPS = 8


def quantised(p: np.ndarray) -> np.ndarray:
    """Probabilities as one byte each; 0 stands for 0, 1 for certainty."""
    with np.errstate(divide="ignore"):
        steps = 1 + np.rint(-STEPS * np.log2(p))
    return np.where(p > 0, np.clip(steps, 1, 255), 0).astype(np.uint8)


PROBABILITY = np.concatenate([[0.0], 2.0 ** (-np.arange(255) / STEPS)])


def successor(at: Callable, first: np.ndarray, last: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each wanted value, the first place from `first` on, before `last`,
    whose value is not below it; `last` if there is none."""
    first, last = first.copy(), last.copy()
    pending = np.flatnonzero(first < last)
    while len(pending):
        middle = (first[pending] + last[pending]) >> 1
        below = at(middle) < wanted[pending]
        first[pending[below]] = middle[below] + 1
        last[pending[~below]] = middle[~below]
        pending = pending[first[pending] < last[pending]]
    return first


class Monotone:
    """An increasing sequence of unsigned 64-bit numbers in Elias-Fano form."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.base = values[0] if self.size else np.uint64(0)
        gaps = values - self.base
        mean = int(gaps[-1]) // self.size if self.size else 0
        # Low parts take whole bytes, at most 7.
        self.width = min(-(-mean.bit_length() // 8), 7)
        self.low = np.ascontiguousarray(gaps.view(np.uint8).reshape(-1, 8)[:, : self.width].T)
        high = (gaps >> np.uint64(8 * self.width)).astype(np.int64)
        bits = np.zeros((high[-1] if self.size else 0) + self.size + 1, bool)
        bits[high + np.arange(self.size)] = True
        self.bits = np.packbits(bits)
        self.ones, self.zeros = np.flatnonzero(bits), np.flatnonzero(~bits)

    def at(self, place: np.ndarray) -> np.ndarray:
        value = (self.ones[place] - place).astype(np.uint64)
        for k in reversed(range(self.width)):
            value = value << np.uint64(8) | self.low[k][place]
        return value + self.base

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted value, -1 if it is not there."""
        inside = np.flatnonzero((wanted >= self.base) & (self.size > 0))
        high = ((wanted[inside] - self.base) >> np.uint64(8 * self.width)).astype(np.int64)
        inside, high = inside[high < len(self.zeros)], high[high < len(self.zeros)]
        # Between two zeros lie the values that share a high part.
        first = np.where(high > 0, self.zeros[high - 1] - high + 1, 0)
        place = successor(self.at, first, self.zeros[high] - high, wanted[inside])
        found = np.full(len(wanted), -1)
        there = place < self.size
        there[there] = self.at(place[there]) == wanted[inside[there]]
        found[inside[there]] = place[there]
        return found


class Trie:
    """Contexts with their counts and back-off weights, and the smoothed
    probability of every word seen after them.

    `key` is a pair's context, `child` its follower and `count` how often they
    occur together, in any order and with repeats.  Absolute discounting takes
    the same amount from every pair; a context passes what its pairs lost on."""

    def __init__(self, key: np.ndarray, child: np.ndarray, count: np.ndarray):
        key, child, count = key[count > 0], child[count > 0], count[count > 0]
        order = np.lexsort((child, key))
        key, child = key[order], child[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (child[1:] != child[:-1])
        pair = np.flatnonzero(new)
        count = np.add.reduceat(count[order], pair).astype(np.int64) if len(pair) else np.zeros(0, np.int64)
        key, self.child = key[pair], child[pair]
        opens = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        self.context = Monotone(key[opens])
        self.start = Monotone(np.append(opens, len(key)).astype(np.uint64))
        self.total = np.add.reduceat(count, opens) if len(opens) else np.zeros(0, np.int64)
        followers = np.diff(np.append(opens, len(key)))
        once, twice = np.count_nonzero(count == 1), np.count_nonzero(count == 2)
        discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
        self.probability = quantised((count - discount) / np.repeat(self.total, followers))
        self.passed = quantised(discount * followers / self.total)

    def look_up(self, key: np.ndarray, size: np.ndarray, child: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For contexts `key`, of which each is asked about its next `size`
        entries of `child`: the contexts' counts and quantised back-off
        weights, and every entry's quantised probability."""
        node = self.context.find(key)
        known = node >= 0
        total, passed = np.zeros(len(key), np.int64), np.zeros(len(key), np.uint8)
        total[known], passed[known] = self.total[node[known]], self.passed[node[known]]
        first, last = np.zeros(len(key), np.int64), np.zeros(len(key), np.int64)
        first[known] = self.start.at(node[known])
        last[known] = self.start.at(node[known] + 1)
        last = np.repeat(last, size)
        place = successor(lambda i: self.child[i], np.repeat(first, size), last, child)
        seen = np.flatnonzero(place < last)
        seen = seen[self.child[place[seen]] == child[seen]]
        code = np.zeros(len(child), np.uint8)
        code[seen] = self.probability[place[seen]]
        return total, passed, code
