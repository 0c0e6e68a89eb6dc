"""The Merkle manifest against a tree hashed in plain Python."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F

from punctual.llm.manifest import exchange_roots, folded_root, merkle_manifest, proof_digest, row_digest
from punctual.llm.queries import dataset_manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of `nodes`, and every node's siblings from its level up."""
    under, found = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for i in under[k]:
                    found[i] += [nodes[j] for j in run if j != k]
        under = [[i for k in run for i in under[k]] for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], found


def written(*values) -> str:
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


@pytest.mark.parametrize("count", [1, 2, 16, 17, 33, 256, 257, 300, 4100])
def test_every_node_hears_all_roots(spark, count):
    nodes = [digest(str(i)) for i in range(count)]
    rows = [(7, i, count, n) for i, n in enumerate(nodes)] + [(8, 0, 1, "alone")]
    found = exchange_roots(spark.createDataFrame(rows, "tree long, place long, count long, node string"))
    root, proofs = tree(nodes)
    rows = {(r.tree, r.place): r for r in found.collect()}
    assert len(rows) == count + 1 and rows[8, 0].root == "alone" and rows[8, 0].path == []
    for i, proof in enumerate(proofs):
        row = rows[7, i]
        assert row.root == root
        assert "".join(level.before + level.after for level in row.path) == "".join(proof)


def check(rows, found):
    """`rows` are (doc_id, source, text); `found` maps leaves to result rows."""
    sources = {}
    for doc_id, source, text in rows:
        sources.setdefault(source, []).append((doc_id is not None, doc_id or 0, digest(written(doc_id, source, text))))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for *_, leaf in sorted(sources[s])]) for s in order}
    root, upper = tree([trees[s][0] for s in order])
    for s, top in zip(order, upper):
        for (*_, leaf), proof in zip(sorted(sources[s]), trees[s][1]):
            assert (digest(*proof, *top), trees[s][0], root, root) in found[leaf]


def test_manifest_of_made_up_rows(spark):
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "é": 300, "hot": 4400, **{f"s{i}": 1 for i in range(14)}}
    rows, i = [(None, "a", None), (5, "a", "same"), (5, "a", "same"), (5, "a", "other")], 0
    for source, size in sizes.items():
        for _ in range(size):
            i += 1
            rows.append((i * 7919 % 100003, source, None if i % 11 == 0 else f"Text {i}"))
    # `leaf`, `tree` and `place` clash with names that the manifest uses itself.
    frame = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "doc_id long, source string, text string, leaf string, tree int, place int")
    manifest = merkle_manifest(frame.repartition(5), row_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    folded = manifest.select("leaf", proof_digest(F.col("proof")), "subroot", "root", folded_root(F.col("leaf"), F.col("proof")))
    found = {}
    for leaf, *rest in folded.collect():
        found.setdefault(leaf, set()).add(tuple(rest))
    assert manifest.count() == len(rows)
    check(rows, found)
    assert merkle_manifest(frame.limit(0), F.lit("x")).count() == 0


def test_tampered_documents_fail(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    rows = dataset_manifest(spark, data_dir).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        changed = zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and text != text.lower()
        assert r.verified == (not changed) and (r.folded_root == r.root) == r.verified
