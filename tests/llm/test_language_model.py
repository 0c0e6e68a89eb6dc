"""Language-model scores against counts in plain Python and held-out texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from punctual.llm import language_model
from punctual.llm.gram_trie import PROBABILITY, Monotone, Trie
from punctual.llm.language_model import language_model_scores
from punctual.llm.queries import language_model_scores as scored_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*WORD.findall(lowered), None]


@pytest.mark.parametrize("size,top", [(0, 1), (1, 1), (3, 2**64 - 1), (1000, 2**64 - 1), (1000, 1000), (5000, 2**40)])
def test_monotone_sequences(size, top):
    pick = random.Random(size)
    values = np.array(sorted({pick.randint(0, top) for _ in range(size)}), np.uint64)
    sequence = Monotone(values)
    assert (sequence.at(np.arange(len(values))) == values).all()
    assert (sequence.find(values) == np.arange(len(values))).all()
    others = np.array([pick.randint(0, top) for _ in range(100)], np.uint64)
    place = {v: i for i, v in enumerate(values.tolist())}
    assert sequence.find(others).tolist() == [place.get(v, -1) for v in others.tolist()]


def test_trie_of_counted_pairs():
    pick = random.Random(3)
    pairs = [(pick.randint(0, 40) * 2**57, pick.randint(0, 30) * 2**27, pick.randint(0, 3)) for _ in range(3000)]
    key, child, count = (np.array(c, k) for c, k in zip(zip(*pairs), (np.uint64, np.uint32, np.uint32)))
    trie, counted, total = Trie(key, child, count), Counter(), Counter()
    for k, c, n in pairs:
        counted[k, c] += n
        total[k] += n
    contexts = np.array([k * 2**57 for k in range(50)], np.uint64)
    followers = np.tile(np.arange(32, dtype=np.uint32) * 2**27, 50).astype(np.uint32)
    found, passed, code = trie.look_up(contexts, np.full(50, 32), followers)
    assert found.tolist() == [total[k] for k in contexts.tolist()]
    for i, k in enumerate(contexts.tolist()):
        seen = [counted[k, c] for c in followers[:32].tolist()]
        p = PROBABILITY[code[32 * i : 32 * i + 32]]
        assert [x > 0 for x in p] == [n > 0 for n in seen]
        if total[k]:
            assert p.sum() + PROBABILITY[passed[i]] == pytest.approx(1, abs=0.05)


@pytest.mark.parametrize("frequent,per_range", [(1024, 10**6), (2, 50), (10**9, 50)])
def test_scores_match_plain_counts(spark, monkeypatch, frequent, per_range):
    """With no, some and all words' contexts spread over slices."""
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    monkeypatch.setattr(language_model, "PAIRS_PER_RANGE", per_range)
    pick = random.Random(1)
    texts = [None, "", " \n", "Ab ab AB", "É é", "a " * 500, "only here"]
    texts += [" ".join(str(int(pick.expovariate(0.05))) for _ in range(pick.randint(0, 80))) for _ in range(60)]
    # `words` and `block` clash with names that the model uses itself.
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "a b", "x", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, words string, block int").repartition(3)
    found = {r.doc_id: r for r in language_model_scores(documents, F.col("doc_id") % 4 != 0).collect()}
    counts = Counter(t for i, text, *_ in rows if i is not None and i % 4 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        row, own = found[i], tokens(text)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own)
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert row.score <= 1e-9 and math.isfinite(row.score)
    assert found[5].score > found[5].base_score / 2
    assert language_model_scores(documents.limit(0), F.lit(True)).count() == 0
    nothing = language_model_scores(documents, F.lit(False)).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 for r in nothing)


def test_pairs_predict_held_out_documents(spark, data_root):
    rows = [r for r in scored_documents(spark, os.path.join(data_root, "sf0.01")).collect() if r.held_out]
    n = sum(r.n_tokens for r in rows)
    gain = sum(r.score - r.base_score for r in rows) / n
    print("gain per token", gain)
    assert rows and gain > 0
