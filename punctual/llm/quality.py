"""Quality rules: word and repetition measures, and perplexity bands.

Perplexity comes from a modified Kneser-Ney model of neighbouring word pieces,
counted over the reference documents: all that are labelled good, and for
languages with few of them every document that passes the base rules.  Pieces
of PIECE_BYTES bytes see how words are built and how they follow each other,
while a corpus holds far fewer different pairs of them than of whole words.
The texts are dealt into two halves by their hash, and each half is scored by
the model of the other, so no text is scored by what it taught.

A text's log probability is a sum over its pieces and pairs: each piece adds
its own log probability and its back-off, and each pair that the model knows
adds what it gains over backing off.  The model is therefore one table of
hashes and values.  The most frequent ones, a bounded number, are broadcast as
a sorted array; what is left of the table stays distributed and is joined to
the texts' other pieces and pairs.  The reference documents' perplexities set a
lower and an upper bound for each language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.llm.exact_dedup import without_ids
from punctual.llm.language_id import identify_languages, learn_languages
from punctual.llm.tables import small_side, stored
from punctual.llm.words import Texts, Words, byte_hashes, mixed, run_hashes, spans, text_blocks, words_of

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
REPEAT_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
PIECE_BYTES = 3
# Pieces and pairs whose values are broadcast at most.
FREQUENT_GRAMS = 1 << 22
# The share of reference documents beyond either bound.
BEYOND = 0.001
# A language with fewer good documents is judged by all of its documents that
# pass the base rules.
LEAST_REFERENCES = 50

MEASURES = (
    "doc_id long, lang string, text_hash long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long"
)


def text_hash(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def half_pieces(texts: Texts, half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word pieces of every text with a mark for its end, as keys whose
    last bit names the model they belong to, and each key's text."""
    words = words_of(texts)
    length = words.end - words.start
    count = -(-length // PIECE_BYTES)
    start = spans(np.zeros(len(count), np.int64), count) * PIECE_BYTES + np.repeat(words.start, count)
    left = np.repeat(words.end, count) - start
    padded = np.append(texts.data, np.zeros(PIECE_BYTES, np.uint8))
    piece = np.zeros(len(start), np.uint64)
    for k in range(PIECE_BYTES):
        piece = piece << np.uint64(8) | padded[start + k] * (left > k)
    # Whether the word ends with this piece is part of it.
    piece = piece << np.uint64(1) | (left <= PIECE_BYTES)
    first = np.concatenate([[0], np.cumsum(count)])[words.first]
    keys = np.insert(mixed(piece + np.uint64(1)), first[1:], np.uint64(0))
    text = np.repeat(np.arange(len(texts.rows)), np.diff(first) + 1)
    own = half[text].astype(np.uint64)
    keys = mixed(keys + own + np.uint64(1)) & ~np.uint64(1) | own
    return keys.view(np.int64), text


class SortedGrams:
    """Values of hashed grams in a sorted array, with the places where their
    leading bits begin."""

    def __init__(self, grams: np.ndarray, values: np.ndarray):
        grams = grams.view(np.uint64)
        order = np.argsort(grams)
        self.grams, self.values = grams[order], values[order].astype(np.float32)
        bits = max(len(grams).bit_length(), 1)
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(self.grams >> self.shift, np.arange(2**bits + 1, dtype=np.uint64)).astype(np.int32)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The wanted grams' values, 0 for those that are not there, and which
        are."""
        wanted = wanted.view(np.uint64)
        value, found = np.zeros(len(wanted)), np.zeros(len(wanted), bool)
        lead = (wanted >> self.shift).astype(np.int64)
        place, last = self.first[lead], self.first[lead + 1]
        pending = np.flatnonzero(place < last)
        while len(pending):
            at = place[pending]
            match = self.grams[at] == wanted[pending]
            value[pending[match]] = self.values[at[match]]
            found[pending[match]] = True
            place[pending] += 1
            pending = pending[~match & (at + 1 < last[pending])]
        return value, found


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    second = second.view(np.uint64)
    return (second << np.uint64(17) | second >> np.uint64(47)).view(np.int64) ^ first


def pair_key(first: Column, second: Column) -> Column:
    """`pair_keys` as a column."""
    turned = F.shiftleft(second, 17).bitwiseOR(F.shiftrightunsigned(second, 47))
    return turned.bitwiseXOR(first)


def count_pairs(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """`first`, `second` and `n`: neighbouring pieces of all texts, for the
    model of the half that the text is not in."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            half = 1 - (batch.column(1).to_numpy() & 1)
            for block in text_blocks(batch.column(0)):
                keys, text = half_pieces(block, half[block.rows.start : block.rows.stop])
                at = np.flatnonzero(text[1:] == text[:-1])
                _, one, n = np.unique(pair_keys(keys[at], keys[at + 1]), return_index=True, return_counts=True)
                columns = [keys[at[one]], keys[at[one] + 1], n]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["first", "second", "n"])

    counted = documents.select(text_col, text_hash(text_col)).mapInArrow(count, "first long, second long, n long")
    return counted.groupBy("first", "second").agg(F.sum("n").alias("n"))


def discount(counts: DataFrame, n: str) -> Column:
    """The modified Kneser-Ney discount of column `n`, from how many rows of
    `counts` hold 1, 2, 3 and 4 there."""
    of = {k: 0 for k in range(1, 5)} | {r[0]: r[1] for r in counts.where(F.col(n) <= 4).groupBy(n).count().collect()}
    y = of[1] / max(of[1] + 2 * of[2], 1)
    one, two, more = (min(max(k - (k + 1) * y * of[k + 1] / max(of[k], 1), 0.1), k - 0.1) for k in (1, 2, 3))
    return F.when(F.col(n) == 1, one).when(F.col(n) == 2, two).otherwise(F.lit(more))


def kneser_ney(pairs: DataFrame) -> tuple[DataFrame, list[float]]:
    """The model of counted pairs: `gram` (a word's or pair's key), `n` and
    `value`, and for both halves the log probability of an unknown word, which
    the values of words are relative to."""
    taken = discount(pairs, "n")
    contexts = pairs.groupBy(F.col("first").alias("context")).agg(
        F.sum("n").alias("total"), F.log(F.sum(taken) / F.sum("n")).alias("log_passed")
    )
    followers = stored(pairs.groupBy(F.col("second").alias("word")).agg(F.count("*").alias("before")), "followers")
    # Single words weigh by the number of different words they follow.
    less = discount(followers, "before")
    half = F.col("word").bitwiseAND(F.lit(1)).alias("half")
    sums = {r[0]: r for r in followers.groupBy(half).agg(F.sum("before"), F.sum(less), F.count("*")).collect()}
    total = [float(sums[h][1]) if h in sums else 1.0 for h in (0, 1)]
    unknown = [sums[h][2] / sums[h][1] / (sums[h][3] + 1) if h in sums else 1.0 for h in (0, 1)]
    by_half = lambda key, values: F.when(key.bitwiseAND(F.lit(1)) == 0, values[0]).otherwise(F.lit(values[1]))
    word = F.coalesce("word", "context")
    own = F.coalesce((F.col("before") - less) / by_half(word, total), F.lit(0.0))
    words = stored(
        followers.join(contexts, F.col("word") == F.col("context"), "full").select(
            word.alias("word"),
            F.coalesce("total", F.lit(1)).alias("total"),
            F.coalesce("log_passed", F.lit(0.0)).alias("log_passed"),
            F.log(own + by_half(word, unknown)).alias("log_p"),
        ),
        "model-words",
    )
    log_unknown = [float(np.log(p)) for p in unknown]
    side = small_side(words)
    first = side.select(F.col("word").alias("first"), "total", "log_passed")
    second = side.select(F.col("word").alias("second"), "log_p")
    gain = F.log1p((F.col("n") - taken) / F.col("total") / F.exp(F.col("log_passed") + F.col("log_p")))
    known = pairs.join(first, "first").join(second, "second")
    single = F.col("log_passed") + F.col("log_p") - by_half(F.col("word"), log_unknown)
    model = known.select(pair_key(F.col("first"), F.col("second")).alias("gram"), "n", gain.alias("value")).unionByName(
        words.select(F.col("word").alias("gram"), F.col("total").alias("n"), single.alias("value"))
    )
    return stored(model, "language-model"), log_unknown


def perplexities(documents: DataFrame, model: DataFrame, log_unknown: list[float], text_col: str) -> DataFrame:
    """`scored_hash` of every different text and its `log_perplexity`, a mean
    per piece."""
    size = F.floor(F.log2("n")).cast("int")
    least, room = 64, FREQUENT_GRAMS
    for power, grams in sorted(model.groupBy(size).count().collect(), reverse=True):
        room -= grams
        if room < 0:
            break
        least = power
    frequent = model.where(size >= least).select("gram", "value").toArrow()
    shared = documents.sparkSession.sparkContext.broadcast(
        SortedGrams(frequent["gram"].to_numpy(), frequent["value"].to_numpy())
    )
    # With every gram at hand, those that are not found are in no model.
    whole = room >= 0

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = shared.value
        for batch in batches:
            hashes = batch.column(1).to_numpy()
            for block in text_blocks(batch.column(0)):
                own = hashes[block.rows.start : block.rows.stop]
                keys, text = half_pieces(block, own & 1)
                at = np.flatnonzero(text[1:] == text[:-1])
                tokens = np.bincount(text, minlength=len(own))
                keys = np.concatenate([keys, pair_keys(keys[at], keys[at + 1])])
                text = np.concatenate([text, text[at]])
                value, found = grams.find(keys)
                known = np.bincount(text, value, len(own)) + tokens * np.where(own & 1, log_unknown[1], log_unknown[0])
                rare = np.zeros(0, np.int64) if whole else np.flatnonzero(~found)
                # A text's own row has its hash for a key, which spreads them.
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([own, own[text[rare]]])),
                        pa.array(np.concatenate([own, keys[rare]])),
                        pa.array(np.concatenate([tokens, np.zeros(len(rare), np.int64)])),
                        pa.array(np.concatenate([known, np.zeros(len(rare))])),
                    ],
                    names=["scored_hash", "key", "tokens", "known"],
                )

    looked_up = documents.select(text_col, text_hash(text_col)).mapInArrow(
        look_up, "scored_hash long, key long, tokens long, known double"
    )
    if whole:
        looked_up = looked_up.withColumn("value", F.lit(0.0))
    else:
        rest = model.where(size < least).select("gram", "value")
        looked_up = looked_up.join(rest, F.col("key") == F.col("gram"), "left").where("tokens > 0 OR value IS NOT NULL")
    # Equal texts add up to a multiple of both sums.
    return looked_up.groupBy("scored_hash").agg(
        (-F.sum(F.col("known") + F.coalesce("value", F.lit(0.0))) / F.sum("tokens")).alias("log_perplexity")
    )


def repeated_words(words: Words, width: int = REPEAT_WORDS) -> np.ndarray:
    """For each text, its words inside runs of `width` words that it holds
    twice or more."""
    count = np.diff(words.first)
    start = spans(words.first[:-1], np.maximum(count - width + 1, 0))
    text = np.repeat(np.arange(len(count)), np.maximum(count - width + 1, 0))
    key = run_hashes(words.hash, start, start + width)
    order = np.lexsort((key, text))
    same = (key[order][1:] == key[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edge = np.bincount(start[twice], minlength=len(words.hash) + 1) - np.bincount(
        start[twice] + width, minlength=len(words.hash) + 1
    )
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edge[:-1]) > 0)])
    return covered[words.first[1:]] - covered[words.first[:-1]]


def repeated_lines(texts: Texts, words: Words) -> np.ndarray:
    """For each text, its lines that hold a word and equal an earlier line."""
    breaks = np.flatnonzero(texts.data == 10)
    start = np.union1d(texts.begin[texts.end > texts.begin], breaks + 1)
    start = start[start < len(texts.data)]
    text = np.searchsorted(texts.end, start, "right")
    end = np.minimum(np.append(breaks, len(texts.data))[np.searchsorted(breaks, start)], texts.end[text])
    worded = np.searchsorted(words.start, start) < np.searchsorted(words.start, end)
    start, end, text = start[worded], end[worded], text[worded]
    key = byte_hashes(texts.data, start, end)
    order = np.lexsort((key, text))
    same = (key[order][1:] == key[order][:-1]) & (text[order][1:] == text[order][:-1])
    return np.bincount(text[order][1:][same], minlength=len(texts.rows))


def sums(values: np.ndarray, texts: Texts) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[texts.end] - total[texts.begin]


def measured(documents: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """Measures of every document."""
    names = [x.split()[0] for x in MEASURES.split(", ")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(3)):
                words = words_of(block)
                worded = np.zeros(len(block.data) + 1, np.int32)
                worded[words.start] += 1
                worded[words.end] -= 1
                letters = (np.cumsum(worded[:-1]) > 0) & ((block.data & 0xC0) != 0x80)
                own = batch.slice(block.rows.start, len(block.rows))
                columns = [
                    np.diff(words.first),
                    sums(letters, block),
                    sums(SYMBOLS[block.data], block),
                    repeated_lines(block, words),
                    repeated_words(words),
                ]
                yield pa.RecordBatch.from_arrays(
                    [*own.columns[:3], *(pa.array(c, pa.int64()) for c in columns)],
                    names=names,
                )

    rows = documents.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(lang_col).cast("string").alias("lang"),
        text_hash(text_col).alias("text_hash"),
        F.col(text_col),
    )
    return rows.mapInArrow(measure, MEASURES)


def with_languages(documents: DataFrame, measures: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """`measures` with `own_lang`: the language given, or for documents without
    one the language of the others that their text fits best."""
    if measures.where("lang IS NULL").isEmpty():
        return measures.withColumn("own_lang", F.col("lang"))
    known = documents.where(F.col(lang_col).isNotNull())
    filters = learn_languages(known.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")))
    unknown = documents.where(F.col(lang_col).isNull()).select(text_hash(text_col).alias("id"), F.col(text_col).alias("text"))
    found = identify_languages(unknown, filters, "id").groupBy(F.col("doc_id").alias("found_hash"))
    fitting = small_side(stored(found.agg(F.first("lang_pred").alias("lang_pred")), "fitting-languages"))
    return measures.join(fitting, F.col("text_hash") == F.col("found_hash"), "left").withColumn(
        "own_lang", F.coalesce("lang", "lang_pred")
    )


def with_references(measures: DataFrame, labels: DataFrame | None) -> DataFrame:
    """`measures` with `reference`: whether the model and the bounds come from
    this document.  It is labelled good, or passes the base rules and is of a
    language with too few good documents."""
    if labels is None:
        return measures.withColumn("reference", ~F.col("base_failed"))
    good = labels.where("quality = 1").select(F.col("doc_id").alias("good_id")).distinct()
    marked = measures.join(small_side(stored(good, "good-documents")), F.col("doc_id") == F.col("good_id"), "left")
    usable = F.col("good_id").isNotNull() & ~F.col("base_failed")
    enough = stored(
        marked.where(usable).groupBy(F.col("own_lang").alias("labelled_lang")).count().where(F.col("count") >= LEAST_REFERENCES),
        "labelled-languages",
    )
    return marked.join(small_side(enough), F.col("own_lang") == F.col("labelled_lang"), "left").withColumn(
        "reference", ~F.col("base_failed") & (F.col("good_id").isNotNull() | F.col("labelled_lang").isNull())
    )


def quality_verdicts(
    documents: DataFrame,
    labels: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """One row per row of `documents`: `doc_id`, `n_words`, `word_chars`,
    `n_symbols`, `n_dup_lines`, `n_repeat_words`, `base_failed`, `kept` and
    `log_perplexity`.

    `base_failed` marks texts of fewer than 20 words and texts of which more
    than 30 % of the words lie in runs of 8 words found twice or more; of the
    others, `kept` holds for those within their language's perplexity bounds.
    A null text has no words.  `labels` (`doc_id`, `quality` 0 or 1) names
    the good documents that the model and the bounds come from; a language with
    few of them is judged by its own documents."""
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    measures = stored(
        measured(documents, id_col, text_col, lang_col).withColumn("base_failed", failed), "quality-measures"
    )
    measures = stored(
        with_references(with_languages(documents, measures, text_col, lang_col), labels), "quality-references"
    )
    references = measures.where("reference").select(F.col("text_hash").alias("reference_hash")).distinct()
    chosen = documents.select(text_col).join(
        small_side(stored(references, "reference-texts")), text_hash(text_col) == F.col("reference_hash"), "left_semi"
    )
    model, log_unknown = kneser_ney(stored(count_pairs(chosen, text_col), "word-pairs"))
    scores = small_side(stored(perplexities(documents, model, log_unknown, text_col), "perplexities"))
    scored = stored(measures.join(scores, F.col("text_hash") == F.col("scored_hash")), "quality-scores")
    bounds = (
        scored.where("reference")
        .groupBy(F.col("own_lang").alias("bound_lang"))
        .agg(F.percentile_approx("log_perplexity", [BEYOND, 1 - BEYOND], 10000).alias("band"))
    )
    within = F.col("log_perplexity").between(F.col("band")[0], F.col("band")[1])
    # A language has one row; one without a bound has no text that passes.
    return scored.join(F.broadcast(bounds), F.col("own_lang").eqNullSafe(F.col("bound_lang")), "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"),
        "log_perplexity",
    )


def good_documents(documents: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id") -> DataFrame:
    """`documents` without those that the rules reject, columns unchanged."""
    rejected = quality_verdicts(documents, labels, id_col).where(~F.col("kept"))
    return without_ids(documents, rejected.select(F.col("doc_id").alias(id_col)), id_col)
