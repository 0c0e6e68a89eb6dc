"""Licence scans against a comparison with all stretches of a text."""

from __future__ import annotations

import random
import re

from punctual.llm.licences import LEAST_DICE, TEMPLATES, licence_matches

WORDS = re.compile("[a-z0-9]+")


def pairs_of(words):
    return set(zip(words, words[1:]))


def all_stretches(text):
    """The licences that any stretch of a text is alike, and how much."""
    words, found = WORDS.findall((text or "").lower()), {}
    for name, texts in TEMPLATES.items():
        for template in texts:
            own = WORDS.findall(template.lower())
            for i in range(len(words) - 1):
                part, whole = pairs_of(words[i : i + len(own)]), pairs_of(own)
                score = 2 * len(part & whole) / (len(part) + len(whole))
                if score >= LEAST_DICE:
                    found[name] = max(found.get(name, 0), score)
    return found


def test_licences_wherever_they_stand(spark):
    pick = random.Random(4)
    filler = lambda n: " ".join(pick.choice(["some", "other", "words", "licensed", "under", "the", "software"]) for _ in range(n))
    mit, mpl = TEMPLATES["MIT"][-1], TEMPLATES["MPL-2.0"][0]
    edited = mit.split()
    edited[40:42] = ["changed"]
    texts = [
        None, "", "word", filler(300),
        f"{filler(50)}\n{mit.replace(' ', chr(10), 30)}\n{filler(50)}",
        "Copyright 2020 Jane Doe. Released under the MIT License.",
        f"/* {mpl} */ {filler(20)}",
        f"{filler(9)} {' '.join(edited)}",
        mit[: len(mit) * 3 // 4],
        f"{TEMPLATES['BSD-3-Clause'][1]} {filler(5)} Licensed under CC BY 4.0.",
        f"{filler(5)} {TEMPLATES['ISC'][0]}",
    ]
    # `place` and `number` clash with names that the scan uses itself.
    documents = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, place int, number string")
    found = {}
    for r in licence_matches(documents).collect():
        found.setdefault(r.doc_id, {})[r.licence] = round(r.dice, 9)
    for i, text in enumerate(texts):
        expected = {name: round(score, 9) for name, score in all_stretches(text).items()}
        own = found.get(i, {})
        assert set(own) <= set(expected) and all(own[n] <= expected[n] for n in own)
        if expected:
            best = max(expected, key=expected.get)
            assert own[best] >= expected[best] - 0.02
    assert set(found) >= {4, 5, 6, 7, 8, 9, 10} and not set(found) & {0, 1, 2, 3}
    assert set(found[9]) >= {"BSD-3-Clause", "CC-BY-4.0"}
    assert licence_matches(documents.limit(0)).count() == 0


def test_lines_and_whole_texts(spark):
    line = "Licensed under CC BY 4.0."
    rows = [(1, f"{line}\n\nOther words, quite a few of them.\n{line} {line}"), (2, line)]
    found = licence_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_lines, r.place, r.whole_text) for r in found) == [(1, 2, 0, False), (2, 1, 0, True)]
