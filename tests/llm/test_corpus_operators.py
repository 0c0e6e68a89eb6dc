"""Corpus operators against brute-force versions, on small made-up texts with
null, empty, repeated and repetitive ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from punctual.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from punctual.llm.language_id import identify_languages, learn_languages
from punctual.llm.licences import licence_matches
from punctual.llm.main_text import article_text, main_texts
from punctual.llm.near_dedup import common_words, drop_near_duplicates, near_duplicates, remaining_links
from punctual.llm.packing import TOKENIZER_FILE, best_fit, pack_documents
from punctual.llm.passages import without_repeated_passages
from punctual.llm.quality import quality_verdicts
from punctual.llm.repeated_strings import without_repeated_strings
from punctual.llm.source_mixing import Mix, mix_sources, mixed_documents

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def made_up_texts() -> dict[int, str | None]:
    """Random words, one word over and over, a short period, shared number
    runs of several lengths, and null, empty and blank texts."""
    pick = random.Random(5)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n ", 3: "a " * 300, 4: "x y z " * 150}
    for i in range(5, 35):
        own = [str(pick.random()) for _ in range(pick.randint(0, 60))]
        texts[i] = " ".join([*own, *map(str, range(40, 40 + pick.randint(10, 200))), *own[:5]])
    texts[35] = texts[34]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    # `keep_id` and `n_words` clash with names that operators use themselves.
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i else None, i, "x") for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, keep_id long, n_words string"
    return spark.createDataFrame(rows, schema).repartition(3)


def test_exact_duplicates(documents, texts):
    found = {r.doc_id: r for r in exact_duplicates(documents).collect()}
    assert len(found) == len(texts)
    for i, text in texts.items():
        equal = [j for j, other in texts.items() if (other or "") == (text or "")]
        row = found[i]
        assert (row.keep_id, row.group_size, row.kept) == (max(equal), len(equal), i == max(equal))
        assert row.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    kept = drop_exact_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == len({t or "" for t in texts.values()})


def test_repeated_passages(documents, texts):
    seen = set()
    found = {r.doc_id: r for r in without_repeated_passages(documents).collect()}
    for i in sorted(texts):
        words, gone = WORD.findall((texts[i] or "").encode()), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        row = found[i]
        assert (row.n_words, row.n_removed, row.kept_text) == (len(words), len(gone), kept.decode())


def test_repeated_strings(documents, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    count = Counter(b[k : k + 400] for b in data.values() for k in range(len(b) - 399))
    for row in without_repeated_strings(documents).collect():
        own = data[row.doc_id]
        gone = bytearray(len(own))
        for k in range(len(own) - 399):
            if count[own[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(own, gone) if not g)
        assert (row.n_removed, row.n_spans, bytes(row.kept)) == (sum(gone), len(re.findall(b"\1+", gone)), kept)


def test_near_duplicates(spark):
    pick = random.Random(2)
    rows, groups = [(0, None), (1, ""), (2, "short"), (3, "short ")], []
    for base in range(4, 64, 4):
        words = [str(pick.randint(0, 10**6)) for _ in range(200)]
        near = [*words[:100], "changed", *words[101:]]
        shuffled = pick.sample(words, 200)
        rows += [(base, " ".join(words)), (base + 1, " ".join(near)), (base + 2, " ".join(shuffled)), (base + 3, " ".join(near))]
        groups.append((base, base, base + 2, base))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates(documents).collect()}
    assert [found[i] for i in range(4)] == [0, 0, 2, 2]
    for base, group in zip(range(4, 64, 4), groups):
        assert tuple(found[base + k] for k in range(4)) == group
    assert drop_near_duplicates(documents).count() == len(set(found.values()))


def test_near_duplicates_among_many_that_share_a_passage(spark):
    # Made-up numbers: all documents share 170 of 200 words, pairs share 198.
    pick = random.Random(6)
    passage = [str(i) for i in range(170)]
    rows = []
    for i in range(0, 160, 2):
        own = [str(pick.random()) for _ in range(30)]
        rows += [(i, " ".join(passage + own)), (i + 1, " ".join(passage + own[:-2] + ["new", str(i)]))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 0.9).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(160)}


def test_near_duplicates_equal_those_of_all_pairs(spark):
    # Made-up numbers: 400 documents share most of their words, and some are
    # copies with a few words changed, so alike by more or less than 0.8.
    pick = random.Random(8)
    passage = [str(i) for i in range(100)]
    texts = []
    for i in range(400):
        if i % 4 == 3:
            words = list(texts[pick.randrange(i)])
            for _ in range(pick.randint(1, 4)):
                words[pick.randrange(len(words))] = str(pick.random())
        else:
            words = passage + [str(pick.random()) for _ in range(pick.randint(10, 60))]
        texts.append(words)
    shingles = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in texts]
    group = list(range(len(texts)))
    for i, mine in enumerate(shingles):
        for j in range(i):
            both = len(mine & shingles[j])
            if both >= 0.8 * (len(mine) + len(shingles[j]) - both) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 200
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(group))


def test_remaining_links_hold_all_similar_pairs_of_different_groups(spark):
    pick = random.Random(9)
    rows = [(0, 0, ""), (1, 1, "one"), (2, 2, "one")]
    for i in range(3, 150):
        words = [str(k) for k in range(pick.choice([1, 4, 5, 9, *range(40, 60)]))]
        words[pick.randrange(len(words))] = str(pick.randint(0, 3))
        rows.append((i, i - i % 3, " ".join(words)))
    shingles = [{tuple(t.split()[k : k + 5]) for k in range(max(len(t.split()) - 4, min(len(t.split()), 1)))} for _, _, t in rows]
    similar = {
        (i, j)
        for i in range(len(rows))
        for j in range(i)
        if rows[i][1] != rows[j][1] and len(shingles[i] & shingles[j]) >= 0.8 * max(len(shingles[i] | shingles[j]), 1)
    }
    texts = spark.createDataFrame(rows, "doc_id long, root long, text string")
    found = {(r.a, r.b) for r in remaining_links(texts, 0.8).collect()}
    assert len(similar) > 50 and similar <= found
    assert all(rows[a][1] != rows[b][1] for a, b in found)


def test_banded_alignment():
    def plain(a, b, band):
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                met = best[i][j] + (x == y and abs(i - j) <= band)
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], met)
        return best[-1][-1]

    pick = random.Random(3)
    for _ in range(500):
        a, b = ([pick.randint(0, 4) for _ in range(pick.randint(0, 20))] for _ in range(2))
        band = pick.randint(1, 9)
        assert common_words(a, b, band) == plain(a, b, band)


def test_packing(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    whole = Tokenizer.from_file(path)
    rows = pack_documents(documents, most_tokens=256).collect()
    ids = {i: whole.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    ends = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        own = ids[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes()) and row.start == 256 * row.piece
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert sum(r.length for r in rows) == sum(map(len, ids.values())) and max(ends.values()) <= 256


def test_best_fit_places_every_piece_once():
    pick = random.Random(1)
    counts = {pick.randint(1, 100): pick.randint(1, 50) for _ in range(40)}
    used: dict[int, set[int]] = {}
    for size, low, high, first, per, offset in best_fit(counts, 100):
        counts[size] -= high - low
        for nth in range(high - low):
            begin = offset + nth % per * size
            places = set(range(begin, begin + size))
            taken = used.setdefault(first + nth // per, set())
            assert not taken & places and begin + size <= 100
            taken |= places
    assert not any(counts.values())


def test_quality_measures(spark, documents):
    line = "one two three four five six seven eight"
    rows = [(1, f"{line}\n{line}\n# & end", "en"), (2, None, None), (3, " ".join(map(str, range(99))), "en")]
    found = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert found[1][1:6] == (19, 2 * 32 + 5, 2, 1, 16) and found[1].base_failed and not found[1].kept
    assert found[2][1:6] == (0, 0, 0, 0, 0) and not found[2].kept
    assert not found[3].base_failed
    assert quality_verdicts(documents.limit(0)).count() == 0


def test_long_texts_of_a_pattern_stay_apart(spark):
    """Two made-up words or lines of 1,024 letters that differ everywhere,
    though sums of powers of an odd base are equal for them."""
    signs = [bin(i).count("1") % 2 for i in range(1024)]
    one, other = ("".join("ab"[s ^ flip] for s in signs) for flip in (0, 1))
    rest = " ".join(map(str, range(19)))
    rows = [(1, f"{one}\n{other}\n{one} c\n{other} c\n{one}", 0), (2, f"{one} {rest}", 0), (3, f"{other} {rest}", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, reference_hash int").withColumn("lang", F.lit("en"))
    assert {r.doc_id: r.n_dup_lines for r in quality_verdicts(documents).collect()} == {1: 1, 2: 0, 3: 0}
    assert [r.n_removed for r in without_repeated_passages(documents).collect()] == [0, 0, 0]


def follow(pick: random.Random, words: list[str], n: int = 200) -> str:
    """A made-up text in which each word has only three successors."""
    at, text = pick.randrange(len(words)), []
    for _ in range(n):
        text.append(words[at])
        at = (3 * at + pick.randrange(3)) % len(words)
    return " ".join(text)


def made_up_words(pick: random.Random, letters: str) -> list[str]:
    return ["".join(pick.choices(letters, k=pick.randint(2, 8))) for _ in range(300)]


def test_quality_rejects_known_words_in_senseless_order(spark):
    pick = random.Random(11)
    words = made_up_words(pick, "abcdefghij")
    rows = [(i, follow(pick, words), "en") for i in range(240)]
    rows += [(i, " ".join(pick.sample(text.split(), 200)), "en") for i, (_, text, _) in enumerate(rows[:40], 240)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(200)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_verdicts(documents, labels).where("kept").collect()}
    assert kept >= set(range(200)) and len(kept & set(range(200, 240))) >= 38 and not kept & set(range(240, 280))


def test_quality_judges_a_language_without_labels_by_itself(spark):
    # Made-up words in two scripts; only the first is labelled.
    pick = random.Random(12)
    latin, cyrillic = made_up_words(pick, "abcdefghij"), made_up_words(pick, "абвгдежзик")
    rows = [(i, follow(pick, latin), "en") for i in range(120)] + [(i, follow(pick, cyrillic), "ru") for i in range(120, 180)]
    rows += [(i, follow(pick, latin), None) for i in range(180, 190)]
    rows += [(i, " | ".join(pick.sample(made_up_words(pick, "abcdefghij"), 100)), None) for i in range(190, 200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(120)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_verdicts(documents, labels).where("kept").collect()}
    assert kept >= set(range(180)) and len(kept & set(range(180, 190))) >= 8 and not kept & set(range(190, 200))


def test_languages(spark):
    # Made-up syllables stand for two languages.
    pick = random.Random(4)
    make = lambda parts: " ".join("".join(pick.choices(parts, k=3)) for _ in range(60))
    parts = {"aa": ["the", "an", "ing", "er"], "bb": ["que", "ció", "los", "ado"]}
    rows = [(i, make(parts[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = learn_languages(documents.where("doc_id < 40"))
    more = spark.createDataFrame([(100, None, None), (101, "12 !", None)], documents.schema)
    found = {r.doc_id: r.lang_pred for r in identify_languages(documents.unionByName(more), filters).collect()}
    assert all(found[i] == lang for i, _, lang in rows) and found[100] == found[101] == "und"


def test_licences(spark):
    rows = [(1, "Some prose here.\nReleased under the MIT License.\nMore."), (2, "No licence at all here."), (3, None)]
    found = licence_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.licence, r.n_lines) for r in found] == [(1, "MIT", 1)]


def test_article_text(spark):
    page = (
        "<body><header><a href=x>Home</a></header><div class='main-content'><h1>T</h1><p>Good &amp; long  enough, with"
        " commas, for a paragraph.</p><p>Ti.</p><div class=comments><p>I disagree, strongly, with all of this.</p></div>"
        "</div><div id=sidebar><p>Read also this long text, for more fun, and so on.</p></div></body"
    )
    assert article_text(page) == "T Good & long enough, with commas, for a paragraph. Ti."
    pages = spark.createDataFrame([(1, "u", None), (2, None, "")], "page_id long, url string, html string")
    assert [(r.text, r.n_chars) for r in main_texts(pages).collect()] == [("", 0), ("", 0)]


def test_mixing_meets_its_targets(spark):
    rows = [(i, "word " * 20, "big" if i % 10 else f"small{i % 20}") for i in range(2000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(documents, Mix(entropy=1.0, max_repeats=3.0)).collect()
    assert abs(sum(r.n_tokens for r in mixed) - 40_000) <= 60
    read = Counter(r.source for r in mixed)
    assert max(Counter(r.doc_id for r in mixed).values()) == 3 and abs(read["small0"] - 300) <= 1
    assert mixed_documents(documents.limit(0)).count() == 0


def test_mixing_reads_every_document_of_a_large_source(spark):
    rows = [(i, "word " * 20, "big" if i % 3 == 0 else f"small{i % 19}") for i in range(2850)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    read = Counter(r.doc_id for r in mixed_documents(documents).collect())
    assert len(read) == 2850 and max(read.values()) <= 4
    assert all(read[i] == 1 for i in range(0, 2850, 3))
