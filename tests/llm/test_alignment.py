"""Token alignment against all pairs of overlapping tokens of every text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from punctual.llm.alignment import token_alignment
from punctual.llm.tokens import byte_of_letter

TEXTS = [
    None, "", " ", "word", "word", "The quick brown fox doesn't jump.", "a  b\n\n c\td ", "<|endoftext|> </s> <0x41> <unk>",
    "été ﬁn 日本語 \U0001f600 done", "▁marked", "\r\n", "x" * 5000, "unbelievably " * 300, "12345 + 67,890 = 80235", " leading",
]


def expected(texts, folder):
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = byte_of_letter()

    def piece(i):
        return bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    rows, count = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [piece(i) for i in b]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            rows.append((0, 0, [], []))
            continue
        a_end = [sum(map(len, a_bytes[: i + 1])) for i in range(len(a))]
        b_end = [sum(map(len, b_bytes[: i + 1])) for i in range(len(b))]
        links = [
            (a[i], b[k])
            for i in range(len(a))
            for k in range(len(b))
            if max(a_end[i] - len(a_bytes[i]), b_end[k] - len(b_bytes[k])) < min(a_end[i], b_end[k])
        ]
        groups, i, k = [], 0, 0
        for end in sorted(set(a_end) & set(b_end)):
            j, m = a_end.index(end) + 1, b_end.index(end) + 1
            groups.append(",".join(map(str, a[i:j])) + "|" + ",".join(map(str, b[k:m])))
            i, k = j, m
        count.update(links)
        rows.append((len(a), len(b), groups, links))
    most = Counter()
    for (_, second_id), n in count.items():
        most[second_id] = max(most[second_id], n)
    return [
        (
            n_a, n_b, len(groups), len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for n_a, n_b, groups, links in rows
    ]


# With few pairs broadcast, the others meet their counts in a shuffle.
@pytest.mark.parametrize("most_pairs", [0, 5, 10**6])
def test_alignment_matches_all_overlaps(spark, most_pairs):
    texts = [*TEXTS, *(t for t in TEXTS[3:7])]
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(None, "word", "x", 0)]
    # `pairs` and `row` clash with names that the alignment uses itself.
    documents = spark.createDataFrame(rows, "doc_id long, text string, pairs string, row int").repartition(3)
    want = expected([t for _, t, *_ in rows], os.environ["TOKENIZER_DIR"])
    found = {r.doc_id: r for r in token_alignment(documents, most_pairs=most_pairs).collect()}
    assert len(found) == len(rows)
    for (i, *_), row in zip(rows, want):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) == row, i
    assert token_alignment(documents.limit(0)).count() == 0
