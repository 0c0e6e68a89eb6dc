import numpy as np

from punctual.llm.near_dedup import BITMAP_WORDS, parity_bitmaps


def test_bitmaps_differ_in_no_more_bits_than_texts_in_shingles():
    pick = np.random.default_rng(3)
    common = pick.integers(0, 2**64, 150, np.uint64)
    texts = [np.concatenate([common[i * 5 :], pick.integers(0, 2**64, i * 7, np.uint64)]) for i in range(20)]
    texts += [common, common[:0]]
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    bitmaps = parity_bitmaps(np.concatenate(texts), text, len(texts)).to_pylist()
    assert all(len(b) == BITMAP_WORDS for b in bitmaps)
    for a, one in zip(texts, bitmaps, strict=True):
        for b, other in zip(texts, bitmaps, strict=True):
            bits = sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(one, other, strict=True))
            assert bits <= len(set(a.tolist()) ^ set(b.tolist()))
