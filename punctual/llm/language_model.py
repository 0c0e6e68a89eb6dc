"""Language-model scores of whole texts, from word pairs of the same corpus.

Texts are cut into blocks, whose distinct pairs of neighbouring words are sent
to the range of contexts they belong to.  Each range becomes a trie of the
learning texts' pairs (`gram_trie`) and answers all blocks; a block then adds
up its texts' scores.  Nothing is held whole anywhere, and the model grows with
the corpus.

Contexts that make up more than one of FREQUENT tokens are spread over SLICES
ranges by the words that follow them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.llm.gram_trie import PROBABILITY, Trie
from punctual.llm.tables import stored
from punctual.llm.words import mixed, text_blocks, words_of

BLOCK_BYTES = 1 << 23
PAIRS_PER_RANGE = 2_000_000
FREQUENT = 1024
SLICES = 64
# What an unseen word counts for.
UNSEEN = 0.1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def planes(values: np.ndarray) -> bytes:
    """Numbers byte by byte, all lowest bytes first: high bytes, mostly equal,
    then compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def numbers(data: bytes, kind: type) -> np.ndarray:
    """What `planes` packed."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


BLOCKS = (
    "block long, words array<long>, uses array<int>, tokens binary, doc_ids array<long>, learned array<boolean>, "
    "lengths array<int>"
)


def token_blocks(documents: DataFrame, learn: Column, id_col: str, text_col: str) -> DataFrame:
    """The texts block by block: sorted hashes of their distinct words with how
    often the learning texts use them, all words by their place among those,
    and each text's id, part and number of words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column(2), BLOCK_BYTES):
                texts.data = LOWER[texts.data]
                words = words_of(texts)
                length = np.diff(words.first).astype(np.int32)
                own = batch.slice(texts.rows.start, len(texts.rows))
                known, token = np.unique(words.hash, return_inverse=True)
                taught = np.repeat(own.column(1).to_numpy(zero_copy_only=False), length)
                uses = np.bincount(token[taught], minlength=len(known)).astype(np.int32)
                whole = [[known.view(np.int64)], [uses], [planes(token.astype(np.uint32))], [own.column(0)], [own.column(1)], [length]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(whole, KINDS)], names=NAMES
                )

    NAMES = [column.split()[0] for column in BLOCKS.split(", ")][1:]
    KINDS = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32())]
    rows = documents.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learned"), text_col
    )
    cut_rows = rows.mapInArrow(cut, BLOCKS.removeprefix("block long, "))
    return stored(cut_rows.withColumn("block", F.monotonically_increasing_id()), "token-blocks")


@dataclass
class Corpus:
    """What all parts of the model need to know: the learning texts' tokens
    (each text has an end), texts and distinct tokens, their frequent words
    with their counts, and each slice's share of all words."""

    tokens: int
    texts: int
    distinct: int
    frequent: np.ndarray
    uses: np.ndarray
    shares: np.ndarray

    def single(self, count: np.ndarray) -> np.ndarray:
        """The probability of a token by itself, from its count."""
        return (count + UNSEEN) / (self.tokens + UNSEEN * (self.distinct + 1))


def describe(blocks: DataFrame) -> Corpus:
    learned = F.arrays_zip("lengths", "learned")
    texts = F.filter(learned, lambda d: d.learned)
    words, count = blocks.select(
        F.sum(F.aggregate(texts, F.lit(0).cast("long"), lambda n, d: n + d.lengths)), F.sum(F.size(texts).cast("long"))
    ).first()
    tokens, count = (words or 0) + (count or 0), count or 0
    vocabulary = (
        blocks.select(F.inline(F.arrays_zip("words", "uses"))).groupBy("words").agg(F.sum("uses").alias("n")).where("n > 0")
    )
    often = F.when(F.col("n") * FREQUENT > tokens, F.struct("words", "n"))
    slices = vocabulary.groupBy(F.shiftrightunsigned("words", 32).bitwiseAND(F.lit(SLICES - 1)).alias("slice")).agg(
        F.count(F.lit(1)).alias("words"), F.sum("n").alias("n"), F.collect_list(often).alias("often")
    )
    rows = slices.collect()
    often = sorted((word & (2**64 - 1), n) for row in rows for word, n in row.often)
    corpus = Corpus(
        tokens,
        count,
        sum(row["words"] for row in rows) + (count > 0),
        np.array([word for word, _ in often], np.uint64),
        np.array([n for _, n in often], np.int64),
        np.zeros(SLICES),
    )
    for row in rows:
        corpus.shares[row["slice"]] = corpus.single(row["n"] + UNSEEN * (row["words"] - 1))
    corpus.shares[0] += corpus.single(count)
    return corpus


@dataclass
class Pairs:
    """A block's pairs: each word and what follows it, the next word or the
    text's end.  `node` holds the contexts' hashes, `size` how many different
    followers each has here and `child` those; `pair` leads from each word to
    its pair, `home` from a word's place to its own context."""

    node: np.ndarray
    size: np.ndarray
    child: np.ndarray
    pair: np.ndarray
    follower: np.ndarray
    home: np.ndarray


def pairs_of(words: np.ndarray, token: np.ndarray, length: np.ndarray, frequent: np.ndarray) -> Pairs:
    """The pairs of a block.  Follower 0 is the end, word i is i + 1."""
    ends = np.cumsum(length)[length > 0] - 1
    follower = np.append(token[1:], 0).astype(np.int64) + 1
    follower[ends] = 0
    child = np.concatenate([[0], words >> np.uint64(32)]).astype(np.uint32)
    spread = np.isin(words, frequent)
    split = np.flatnonzero(spread[token])
    slices = mixed(words[token[split]] + (child[follower[split]] % SLICES).astype(np.uint64) + np.uint64(1))
    node = np.union1d(words[~spread], slices)
    home = np.searchsorted(node, words)
    context = home[token]
    context[split] = np.searchsorted(node, slices)
    key, pair = np.unique(context * (len(words) + 1) + follower, return_inverse=True)
    size = np.bincount(key // (len(words) + 1), minlength=len(node)).astype(np.uint32)
    home[spread] = -1
    return Pairs(node, size, child[key % (len(words) + 1)], pair, follower, home)


ASKED = "range int, block long, node binary, size binary, child binary, uses binary"
ANSWERED = "block long, range int, total binary, passed binary, code binary"


def asked(blocks: DataFrame, corpus: Corpus, ranges: int) -> DataFrame:
    """Each block's distinct pairs, by range of contexts, with how often its
    learning texts use them."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, length = np.array(row["words"], np.int64).view(np.uint64), np.array(row["lengths"], np.int64)
                if not len(words):
                    continue
                found = pairs_of(words, numbers(row["tokens"], np.uint32), length, corpus.frequent)
                taught = np.repeat(np.array(row["learned"], bool), length)
                uses = np.bincount(found.pair[taught], minlength=len(found.child)).astype(np.uint32)
                part = (found.node >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
                cut = np.searchsorted(part, np.arange(ranges + 1, dtype=np.uint64))
                top = np.concatenate([[0], np.cumsum(found.size, dtype=np.int64)])[cut]
                for k in np.flatnonzero(np.diff(cut)).tolist():
                    nodes, pairs = slice(cut[k], cut[k + 1]), slice(top[k], top[k + 1])
                    columns = [found.node[nodes], found.size[nodes], found.child[pairs], uses[pairs]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([k], pa.int32()), pa.array([row["block"]]), *(pa.array([planes(c)]) for c in columns)],
                        names=["range", "block", "node", "size", "child", "uses"],
                    )

    return blocks.select("block", "words", "tokens", "learned", "lengths").mapInArrow(ask, ASKED)


def answer(group: pa.Table) -> pa.Table:
    """Build one range's trie from what all blocks counted, and look up what
    each of them asks for."""
    kinds = {"node": np.uint64, "size": np.uint32, "child": np.uint32, "uses": np.uint32}
    rows = [{c: numbers(v, kinds[c]) for c, v in row.items() if c in kinds} for row in group.to_pylist()]
    trie = Trie(
        np.concatenate([np.repeat(r["node"], r["size"]) for r in rows]),
        np.concatenate([r["child"] for r in rows]),
        np.concatenate([r["uses"] for r in rows]),
    )
    found = [trie.look_up(r["node"], r["size"], r["child"]) for r in rows]
    return pa.table(
        {
            "block": group.column("block"),
            "range": group.column("range"),
            **{name: pa.array([planes(f[i]) for f in found], pa.binary()) for i, name in enumerate(["total", "passed", "code"])},
        }
    )


SCORED = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def scores(row: dict, answers: list[dict], corpus: Corpus) -> pa.Table:
    """The scores of a block's texts, from the answers of all ranges in order."""
    words, length = np.array(row["words"], np.int64).view(np.uint64), np.array(row["lengths"], np.int64)
    token = numbers(row["tokens"], np.uint32)
    total, passed, code = (
        np.concatenate([np.zeros(0, kind), *(numbers(a[name], kind) for a in answers)])
        for name, kind in (("total", np.int64), ("passed", np.uint8), ("code", np.uint8))
    )
    found = pairs_of(words, token, length, corpus.frequent)
    # How often each follower (the end, then all words) was learned.
    count = np.concatenate([[corpus.texts], np.append(total, 0)[found.home]])
    spread = np.flatnonzero(found.home < 0)
    place = np.searchsorted(corpus.frequent, words[spread])
    count[spread + 1] = corpus.uses[place]
    single = corpus.single(count)
    context = np.repeat(np.arange(len(found.node)), found.size)[found.pair]
    seen, rest, held = PROBABILITY[code][found.pair], PROBABILITY[passed[context]], total[context]
    whole, share = count[token + 1], np.ones(len(token))
    split = np.flatnonzero((found.home < 0)[token])
    own = single[found.follower]
    part = np.concatenate([[0], words >> np.uint64(32)])[found.follower[split]] % np.uint64(SLICES)
    share[split] = np.maximum(corpus.shares[part.astype(np.int64)], own[split])
    # The tokens' own distribution counts as one more observation.
    after = (held * (seen + rest * own / share) + own) / (whole + 1)
    text = np.repeat(np.arange(len(length)), length)
    first = np.append(token, 0)[np.minimum(np.cumsum(length) - length, len(token))].astype(np.int64) + 1
    first[length == 0] = 0
    logs, known = np.log10(single), count > 0
    return pa.table(
        {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "n_tokens": length + 1,
            "n_known": np.bincount(text, known[token + 1], len(length)).astype(np.int64) + known[0],
            "base_score": np.bincount(text, logs[token + 1], len(length)) + logs[0],
            "score": np.bincount(text, np.log10(after), len(length)) + logs[first],
        }
    )


def language_model_scores(documents: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `documents`: `doc_id`, `n_tokens`, `n_known` (tokens
    that the learning texts hold), `train_tokens`, `base_score` and `score`,
    base-10 logarithms of the text's probability by single tokens and by the
    model of word pairs.

    The model learns from the rows where `learn` holds.  Letters A to Z count
    as lower case.  A null text is empty; every text has an end, which is a
    token.  Repeated rows all count."""
    blocks = token_blocks(documents, learn, id_col, text_col)
    corpus = describe(blocks)
    words = blocks.select(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x))).first()[0] or 0
    ranges = 1 + words // PAIRS_PER_RANGE
    answers = asked(blocks, corpus, ranges).groupBy("range").applyInArrow(answer, ANSWERED)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        (row,) = block.to_pylist()
        return scores(row, answers.sort_by("range").to_pylist(), corpus)

    found = blocks.drop("uses", "learned").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORED)
    return found.withColumn("train_tokens", F.lit(corpus.tokens).cast("long"))
