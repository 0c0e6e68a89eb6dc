"""Near-duplicate documents by order MinHash.

A document's five-word shingles are labelled with their occurrence, and for
each of several random orders the least ones are taken and put back into text
order.  Documents that agree in such a sample share shingles in the same
sequence, so the samples answer to edits rather than to common words.
Documents that share a sample are compared with a few of its documents, in
full: by the Jaccard similarity of their shingles and by banded alignment.

A passage that many documents share also gives them common samples.  What
comparing with a few leaves open there is settled by rare shingles: similar
documents must share one of the least frequent fifth of their shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.llm.components import components
from punctual.llm.exact_dedup import without_ids
from punctual.llm.tables import small_side, stored
from punctual.llm.words import Words, mixed, run_hashes, spans, text_blocks, words_of

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
# Two documents of the least similarity share a sample of three with
# probability 0.8 ** 3, and miss all samples in 1 of 90,000 cases.
SAMPLES = 16
SAMPLE_SHINGLES = 3
# Documents of each sample that all others of it are compared with.
HUBS = 3
# Shingles are counted by this many leading bits of their hash.  Counts only
# order the shingles, so those that share a count cost time, not links.
COUNT_BITS = 20
# Words of 64 bits in the parity bitmap of a document's shingles.
BITMAP_WORDS = 8


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles in order, and how many it has.  A text
    of fewer than five words is one shingle."""
    count = np.diff(words.first)
    n = np.where(count > 0, np.maximum(count - SHINGLE_WORDS + 1, 1), 0)
    start = spans(words.first[:-1], n)
    end = np.minimum(start + SHINGLE_WORDS, np.repeat(words.first[1:], n))
    return run_hashes(words.hash, start, end), n


def with_occurrence(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Make the second, third, ... equal shingle of a text differ."""
    order = np.lexsort((hashes, text))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    at = np.arange(len(order))
    nth = at - np.maximum.accumulate(np.where(new, at, 0))
    out = hashes.copy()
    again = nth > 0
    out[order[again]] = mixed(hashes[order[again]] + nth[again].astype(np.uint64))
    return out


def samples(hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each text, its SAMPLES samples as hashes."""
    text = np.repeat(np.arange(len(n)), n)
    labelled = with_occurrence(hashes, text)
    wanted = np.minimum(n, SAMPLE_SHINGLES)
    # The least values are almost always below this bound.
    bound = np.where(n > 24, (24.0 / np.maximum(n, 1)) * 2.0**64, 2.0**64 * (1 - 2**-53)).astype(np.uint64)
    bound_of = np.repeat(bound, n)
    out = np.empty((len(n), SAMPLES), np.uint64)
    for sample in range(SAMPLES):
        value = (labelled ^ np.uint64(0x9E3779B97F4A7C15 * (sample + 1) & (2**64 - 1))) * np.uint64(0xD6E8FEB86659FD93)
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xBF58476D1CE4E5B9)
        low = np.flatnonzero(value <= bound_of)
        short = np.bincount(text[low], minlength=len(n)) < wanted
        if short.any():
            low = np.flatnonzero((value <= bound_of) | short[text])
        low = low[np.lexsort((value[low], text[low]))]
        first = np.searchsorted(text[low], np.arange(len(n)))
        chosen = low[spans(first, wanted)]
        chosen.sort()
        last = np.cumsum(wanted)
        out[:, sample] = run_hashes(labelled[chosen], last - wanted, last) + np.uint64(sample)
    return out


def sketched(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """`doc_id`, `digest` of the text and `samples` of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                hashes, n = shingles(words_of(block))
                values = samples(hashes, n)[n > 0].view(np.int64).reshape(-1)
                ends = np.concatenate([[0], np.cumsum(np.where(n > 0, SAMPLES, 0))])
                own = batch.slice(block.rows.start, len(block.rows))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), lists], names=["doc_id", "digest", "samples"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.unhex(F.md5(text)).alias("digest"), text.alias("t"))
    return rows.mapInArrow(sketch, "doc_id long, digest binary, samples array<long>")


def shared_samples(members: DataFrame) -> DataFrame:
    """`sample`, its number `n` of documents and the few, `hubs`, that the
    others are compared with, for samples of several documents."""
    hubs = [F.min("doc_id")] + [F.min_by("doc_id", F.xxhash64("doc_id", F.lit(i))) for i in range(1, HUBS)]
    return members.groupBy("sample").agg(F.count("*").alias("n"), F.array_distinct(F.array(*hubs)).alias("hubs")).where("n > 1")


def candidate_links(members: DataFrame, shared: DataFrame) -> DataFrame:
    """`a`, `b` and `shared`, the samples through which document a is to be
    compared with document b: one of few that stand for a sample."""
    return (
        members.join(shared, "sample")
        .select("doc_id", F.explode("hubs").alias("hub"))
        .where("doc_id <> hub")
        .groupBy(F.greatest("doc_id", "hub").alias("a"), F.least("doc_id", "hub").alias("b"))
        .agg(F.count("*").alias("shared"))
    )


def left_apart(members: DataFrame, shared: DataFrame, roots: DataFrame) -> DataFrame:
    """`doc_id` and group (`root`) of the documents of samples that hold
    several groups and documents not compared with each other."""
    crowded = shared.where(F.col("n") > F.size("hubs") + 1).select("sample")
    grouped = members.join(crowded, "sample").join(roots, F.col("doc_id") == F.col("id"), "left")
    grouped = stored(grouped.select("sample", "doc_id", F.coalesce("root", "doc_id").alias("root")), "crowded-samples")
    open_samples = grouped.groupBy("sample").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    return grouped.join(open_samples, "sample", "left_semi").select("doc_id", "root").distinct()


def distinct_shingles(texts: pa.Array) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
    """Block by block: the rows, their different shingles, and each one's row."""
    for block in text_blocks(texts):
        hashes, n = shingles(words_of(block))
        text = np.repeat(np.arange(len(n)), n)
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(order), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        yield block.rows, hashes[new], text[new]


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """In how many texts shingles occur, by the leading bits of their hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for _, hashes, _ in distinct_shingles(batch.column(0)):
                total += np.bincount(hashes >> np.uint64(64 - COUNT_BITS), minlength=len(total))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(total[place])], names=["place", "n"])

    # At most 2 ** COUNT_BITS rows reach the driver, whatever the corpus.
    found = texts.select("text").mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    return counts


def parity_bitmaps(hashes: np.ndarray, text: np.ndarray, n: int) -> pa.Array:
    """For each of n texts, which of 512 classes hold an odd number of its
    different shingles.  Two texts differ in at least as many shingles as
    their bitmaps in bits."""
    bits = np.zeros((n, BITMAP_WORDS), np.uint64)
    word = (hashes >> np.uint64(6)) % np.uint64(BITMAP_WORDS)
    np.bitwise_xor.at(bits, (text, word.astype(np.int64)), np.uint64(1) << (hashes & np.uint64(63)))
    ends = np.arange(0, n * BITMAP_WORDS + 1, BITMAP_WORDS)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bits.view(np.int64).reshape(-1)))


def rarest_shingles(batches: Iterator[pa.RecordBatch], counts: np.ndarray, least: float) -> Iterator[pa.RecordBatch]:
    """Each document's least frequent shingles, as many as it takes to share
    one with every similar document, with their `place`, and its `size` and
    `bitmap`."""
    for batch in batches:
        for rows, hashes, text in distinct_shingles(batch.column("text")):
            order = np.lexsort((hashes, counts[hashes >> np.uint64(64 - COUNT_BITS)], text))
            size = np.bincount(text, minlength=len(rows))
            first = np.cumsum(size) - size
            wanted = np.where(size > 0, size - np.ceil(least * size - 1e-6).astype(np.int64) + 1, 0)
            wanted = np.minimum(wanted, size)
            own = np.repeat(np.arange(len(rows)), wanted)
            at = spans(first, wanted)
            part = batch.slice(rows.start, len(rows)).select(["doc_id", "root"]).take(pa.array(own))
            bitmaps = parity_bitmaps(hashes, text, len(rows)).take(pa.array(own))
            shingle = pa.array(hashes[order[at]].view(np.int64))
            columns = [*part.columns, shingle, pa.array(at - first[own]), pa.array(size[own]), bitmaps]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "root", "shingle", "place", "size", "bitmap"])


def may_be_similar(a: str, b: str, least: float) -> Column:
    """Whether documents `a` and `b`, structs of `size`, `place` of a common
    shingle and `bitmap`, may share enough shingles; `b` is not the larger."""
    size, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    follow = F.least(size - F.col(f"{a}.place"), size_b - F.col(f"{b}.place"))
    bits = [F.bit_count(F.col(f"{a}.bitmap")[i].bitwiseXOR(F.col(f"{b}.bitmap")[i])) for i in range(BITMAP_WORDS)]
    needed = least / (1 + least) * (size + size_b) - 1e-6
    return (size >= size_b) & (follow >= needed) & (size + size_b - sum(bits[1:], bits[0]) >= 2 * needed)


def remaining_links(texts: DataFrame, least: float) -> DataFrame:
    """`a` and `b`: all documents of different groups (`root`) that may be
    similar, as they share a rare shingle and enough shingles may follow."""
    rarest = partial(rarest_shingles, counts=shingle_counts(texts), least=least)
    columns = "doc_id long, root long, shingle long, place long, size long, bitmap array<long>"
    rare = stored(texts.mapInArrow(rarest, columns), "rare-shingles")
    groups = rare.groupBy("shingle").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    document = F.struct("doc_id", "size", "place", "bitmap")
    rare = stored(rare.join(groups, "shingle", "left_semi").select("shingle", "root", document.alias("a")), "rare-shingles")
    # The smaller of two similar documents has their first common shingle among
    # its very rarest.  The larger one meets the groups of such a shingle first,
    # so documents of one large group never meet each other, and a group of one
    # document is met only if that may be similar.
    smaller = rare.where(F.col("a.place") <= (1 - least) / (1 + least) * F.col("a.size") + 1e-6)
    smaller = smaller.select("shingle", F.col("root").alias("other"), F.col("a").alias("b"))
    groups = smaller.groupBy("shingle", "other").agg(F.count("*").alias("n"), F.first("b").alias("only"))
    meets = (F.col("root") != F.col("other")) & ((F.col("n") > 1) | may_be_similar("a", "only", least))
    meeting = rare.join(groups, "shingle").where(meets).select("shingle", "other", "a")
    return (
        meeting.join(smaller, ["shingle", "other"])
        .where(may_be_similar("a", "b", least))
        .select(F.greatest("a.doc_id", "b.doc_id").alias("a"), F.least("a.doc_id", "b.doc_id").alias("b"))
        .distinct()
    )


def common_words(a: list[int], b: list[int], band: int) -> int:
    """Length of the longest common subsequence that pairs no words more than
    `band` places apart.  A row of the alignment is one whole number whose
    zero bits mark where the length grows."""
    places: dict[int, list[int]] = {}
    for i, word in enumerate(a):
        places.setdefault(word, []).append(i)
    # For each word: its places inside the band, as seen from row `seen`.
    inside = {word: (0, 0, 0) for word in places}
    top = 1 << 2 * band
    row = full = 2 * top - 1
    length = 0
    for j, word in enumerate(b):
        known = places.get(word)
        if known is not None:
            mask, seen, nxt = inside[word]
            mask >>= j - seen
            while nxt < len(known) and known[nxt] <= j + band:
                if known[nxt] >= j - band:
                    mask |= 1 << known[nxt] - j + band
                nxt += 1
            inside[word] = mask, j, nxt
            met = row & mask
            row = ((row + met) | (row - met)) & full
        length += not row & 1
        row = row >> 1 | top
    return length + 2 * band + 1 - row.bit_count()


def is_aligned(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether at least that part of both texts' words is aligned."""
    shorter = min(len(a), len(b))
    differ = np.flatnonzero(a[:shorter] != b[:shorter])
    head = int(differ[0]) if len(differ) else shorter
    a, b = a[head:], b[head:]
    shorter -= head
    differ = np.flatnonzero(a[len(a) - shorter :] != b[len(b) - shorter :])
    tail = shorter - 1 - int(differ[-1]) if len(differ) else shorter
    a, b = a[: len(a) - tail].tolist(), b[: len(b) - tail].tolist()
    total = 2 * (head + tail) + len(a) + len(b)
    widest = int((1 - least) * total) + 1
    band = min(16, widest)
    while True:
        if 2 * (head + tail + common_words(a, b, band)) >= least * total:
            return True
        if band >= widest:
            return False
        band = min(4 * band, widest)


def is_similar(a: Words, b: Words, i: int, hashes: tuple[np.ndarray, np.ndarray], least: float) -> bool:
    shared = len(np.intersect1d(*hashes, assume_unique=True))
    if shared < least * (len(hashes[0]) + len(hashes[1]) - shared):
        return False
    return is_aligned(a.hash[a.first[i] : a.first[i + 1]], b.hash[b.first[i] : b.first[i + 1]], least)


def verified(links: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The links (`a`, `b`) whose documents are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for one in range(0, len(batch), 256):
                part = batch.slice(one, 256)
                sides = [next(text_blocks(part.column(c), 1 << 62)) for c in (2, 3)]
                words = [words_of(side) for side in sides]
                found = []
                for w in words:
                    hashes, n = shingles(w)
                    found.append(np.split(hashes, np.cumsum(n)[:-1]))
                for i in range(len(part)):
                    pair = np.unique(found[0][i]), np.unique(found[1][i])
                    keep[one + i] = is_similar(*words, i, pair, least)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    pairs = links.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return pairs.mapInArrow(compare, "a long, b long")


def joined_groups(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The groups `roots` (`id`, `root`) after joining those that `links` connect."""
    if links.isEmpty():
        return roots
    return small_side(components(roots.select(F.col("id").alias("a"), F.col("root").alias("b")).unionByName(links)))


def near_duplicates(
    documents: DataFrame, least_similarity: float = LEAST_SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of `documents`: `doc_id`, `class_id` (the least id of
    its group of near duplicates) and `kept` (whether it is that document).

    Documents are linked if their five-word shingles have a Jaccard
    similarity of at least `least_similarity` and that part of their words
    aligns in order; groups are whatever such links connect.  Equal texts are
    always grouped, which is all that applies to texts without a word; a null
    text is empty.  Ids must not be null."""
    sketches = stored(sketched(documents, id_col, text_col), "text-samples")
    copies = stored(
        sketches.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"),
        "text-copies",
    )
    copies = small_side(copies).drop("n")
    firsts = sketches.join(copies, "digest", "left").withColumn("first_id", F.coalesce("first_id", "doc_id"))
    different = firsts.where("doc_id = first_id").dropDuplicates(["doc_id"])
    members = different.select("doc_id", F.explode("samples").alias("sample"))
    shared = stored(shared_samples(members), "shared-samples")
    links = stored(candidate_links(members, shared), "candidate-links")
    involved = stored(links.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidates")
    text = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts = stored(
        text.join(small_side(involved), F.col("doc_id") == F.col("id"), "left_semi").dropDuplicates(["doc_id"]),
        "candidate-texts",
    )
    # Most documents belong to the one they share most samples with.  Other
    # links matter only where they would join different groups.
    best = stored(
        links.groupBy("a").agg(F.max_by("b", F.struct("shared", -F.col("b"))).alias("b")), "best-links"
    )
    similar = stored(verified(best, texts, least_similarity), "similar-documents")
    roots = small_side(components(similar))
    other = (
        links.join(best, ["a", "b"], "left_anti")
        .join(roots.select(F.col("id").alias("a"), F.col("root").alias("root_a")), "a", "left")
        .join(roots.select(F.col("id").alias("b"), F.col("root").alias("root_b")), "b", "left")
        .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b"))
        .select("a", "b")
    )
    more = stored(verified(stored(other, "other-links"), texts, least_similarity), "similar-documents")
    roots = joined_groups(roots, more)
    apart = small_side(stored(left_apart(members, shared, roots), "documents-apart"))
    rest = remaining_links(stored(texts.join(apart, "doc_id"), "texts-apart"), least_similarity)
    rest = stored(rest.join(links, ["a", "b"], "left_anti"), "remaining-links")
    roots = joined_groups(roots, stored(verified(rest, texts, least_similarity), "similar-documents"))
    class_id = F.coalesce("root", "first_id")
    return firsts.join(roots, F.col("first_id") == F.col("id"), "left").select(
        "doc_id", class_id.alias("class_id"), (F.col("doc_id") == class_id).alias("kept")
    )


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """`documents` with one document of each group, columns unchanged."""
    dropped = near_duplicates(documents, id_col=id_col).where(~F.col("kept"))
    return without_ids(documents, dropped.select(F.col("doc_id").alias(id_col)), id_col)
