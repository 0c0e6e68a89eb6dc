"""Language identification with bit-sliced Bloom filters.

One filter table serves all languages: each slot holds a bit for every
language, so a lookup returns the set of all languages that know an n-gram.
A document's n-grams are counted for each language, corrected for the share
that the language's filter takes for known by mistake, and the highest count
decides."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.llm.tables import stored
from punctual.llm.words import Texts, mixed, spans, text_blocks

GRAM_BYTES = 4
SLOT_BITS = 20
PROBES = 3
# A language knows the n-grams that make up at least this share of its own,
# which bounds its filter's entries by the inverse.
LEAST_SHARE = 2e-5
# ... unless another language uses the n-gram so many times as much.
MOST_FOREIGN = 4.0
UNKNOWN = "und"

# Bytes that part words: ASCII other than letters.
APART = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """N-grams as numbers, and the text of each.  White space, digits and
    punctuation all count as spaces; n-grams with two spaces in a row or
    nothing but one letter byte are left out."""
    data = np.where(APART[texts.data], np.uint8(32), texts.data).astype(np.uint32)
    count = np.maximum(texts.end - texts.begin - GRAM_BYTES + 1, 0)
    start = spans(texts.begin, count)
    space = data == 32
    double = np.concatenate([[0], np.cumsum(space[:-1] & space[1:]), [0]]) if len(data) else np.zeros(1, np.int64)
    keep = double[start + GRAM_BYTES - 1] == double[start]
    start, text = start[keep], np.repeat(np.arange(len(count)), count)[keep]
    code = data[start]
    for i in range(1, GRAM_BYTES):
        code = (code << np.uint32(8)) | data[start + i]
    return code, text


def lowered(column: pa.Array) -> pa.Array:
    """Lower-cased texts between spaces; null counts as empty."""
    text = pc.utf8_lower(pc.fill_null(column, "").cast(pa.large_string()))
    space = pa.scalar(" ", pa.large_string())
    return pc.binary_join_element_wise(space, text, space, pa.scalar("", pa.large_string()))


@dataclass
class LanguageFilters:
    """`slots` has a row of 64-bit sets for each slot; `mistaken` is each
    language's share of unknown n-grams that look known."""

    languages: list[str]
    slots: np.ndarray
    mistaken: np.ndarray

    @staticmethod
    def probes(code: np.ndarray) -> Iterator[np.ndarray]:
        """Slots of each n-gram."""
        spread = mixed(code.astype(np.uint64) + np.uint64(1))
        for i in range(PROBES):
            yield (spread >> np.uint64(i * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1)

    @classmethod
    def build(cls, languages: list[str], code: np.ndarray, language: np.ndarray) -> LanguageFilters:
        slots = np.zeros((1 << SLOT_BITS, -(-len(languages) // 64)), np.uint64)
        mistaken = []
        for number in range(len(languages)):
            bit = np.uint64(1) << np.uint64(number % 64)
            for at in cls.probes(code[language == number]):
                slots[at, number // 64] |= bit
            mistaken.append(np.count_nonzero(slots[:, number // 64] & bit) / len(slots))
        return cls(languages, slots, np.array(mistaken) ** PROBES)

    def scores(self, texts: Texts) -> np.ndarray:
        """For each text and language, the corrected share of n-grams known."""
        code, text = grams(texts)
        found = None
        for at in self.probes(code):
            found = self.slots[at] if found is None else found & self.slots[at]
        n = np.bincount(text, minlength=len(texts.rows))
        out = np.empty((len(n), len(self.languages)))
        for number in range(len(self.languages)):
            known = (found[:, number // 64] >> np.uint64(number % 64)) & np.uint64(1)
            hits = np.bincount(text, known.astype(np.float64), len(n))
            out[:, number] = (hits - n * self.mistaken[number]) / (1 - self.mistaken[number]) / np.maximum(n, 1)
        return np.clip(out, 0, 1)


def learn_languages(labelled: DataFrame) -> LanguageFilters:
    """Filters from all rows of `labelled` (`lang`, `text`), whose language
    is not null.  Every n-gram of every text is counted."""
    rows = labelled.select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = pc.dictionary_encode(batch.column(0))
            number, names = named.indices.to_numpy(), named.dictionary
            for block in text_blocks(lowered(batch.column(1))):
                code, text = grams(block)
                key = (number[block.rows.start + text].astype(np.uint64) << np.uint64(32)) | code
                key, n = np.unique(key, return_counts=True)
                lang = names.take(pa.array((key >> np.uint64(32)).astype(np.int32)))
                gram = pa.array((key & np.uint64(0xFFFFFFFF)).astype(np.int64))
                yield pa.RecordBatch.from_arrays([lang, gram, pa.array(n)], names=["lang", "gram", "n"])

    counts = stored(
        rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")),
        "language-grams",
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = (
        counts.join(F.broadcast(totals), "lang")
        .withColumn("share", F.col("n") / F.col("total"))
        .where(F.col("share") >= LEAST_SHARE)
    )
    top = shares.groupBy("gram").agg(F.max("share").alias("top"))
    known = shares.join(top, "gram").where(F.col("share") * MOST_FOREIGN >= F.col("top")).select("lang", "gram")
    languages = [r["lang"] for r in totals.orderBy(F.desc("total"), "lang").collect()]
    table = known.toArrow()
    number = {lang: i for i, lang in enumerate(languages)}
    language = np.array([number[x] for x in table["lang"].to_pylist()], np.int64)
    return LanguageFilters.build(languages, table["gram"].to_numpy().astype(np.uint32), language)


def identify_languages(
    documents: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """`doc_id`, `lang_pred` and `score` (0 to 1: how much of the evidence
    is for that language) for every row.  A null text or one without a letter
    is `und`, with score 0; so is everything if no language was learned."""
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own.languages, UNKNOWN], object)
        for batch in batches:
            lettered = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\pL"), False)
            lettered = lettered.to_numpy(zero_copy_only=False)
            best, score = np.full(len(batch), len(own.languages)), np.zeros(len(batch))
            if own.languages:
                for block in text_blocks(lowered(batch.column(1))):
                    rows = slice(block.rows.start, block.rows.stop)
                    shares = own.scores(block)
                    best[rows] = shares.argmax(axis=1)
                    score[rows] = shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-9)
            best[~lettered], score[~lettered] = len(own.languages), 0
            columns = [batch.column(0), pa.array(names[best], pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning, a fifth of them all."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0
