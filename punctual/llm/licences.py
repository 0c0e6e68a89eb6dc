"""Licence scans: texts compared to licence templates.

Texts are normalised to words.  A template is compared with stretches of its
own length, wherever they stand, by the Dice coefficient of their word bigrams.
A stretch that is alike enough must hold one of the template's rarer bigrams, so
only the places that line these up are looked at, and only if enough text
follows there for the coefficient to be reached."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_DICE = 0.8

BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED."
)

# Notices as authors write them, and short licences in full.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS '
        "OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
        "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
        "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
        "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ],
    "LGPL-3.0": [
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ],
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "BSD-2-Clause": [f"{BSD_TERMS} {BSD_DISCLAIMER}"],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        f"{BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
        "or promote products derived from this software without specific prior written permission. "
        f"{BSD_DISCLAIMER}",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this "
        "work.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
}


def words_of(text: Column) -> Column:
    """Lower-case runs of ASCII letters and digits; everything else parts
    words."""
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")


def bigrams(words: Column) -> Column:
    """Each pair of neighbouring words in order, as a hash."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.xxhash64(a, b))


def dice(a: Column, b: Column) -> Column:
    """The Dice coefficient of two arrays of different bigrams."""
    return 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def licence_matches(
    documents: DataFrame,
    templates: dict[str, list[str]] | None = None,
    least_dice: float = LEAST_DICE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row for each licence found in a document: `doc_id`, `licence`,
    `dice` (its best coefficient), the best match's `place` (the number of words
    before it) and `n_words`, `n_lines` (the lines in which matches begin) and
    `whole_text` (whether the document as a whole is alike enough).

    Where several licences match at one place, it counts for the one that it is
    most like, on a tie for the last by name.  Whole texts are searched, however
    long.  Documents without a licence, such as empty and null texts, have no
    row; rows that repeat an id share one."""
    spark = documents.sparkSession
    named = [(name, text) for name, texts in (templates or TEMPLATES).items() for text in texts]
    known = (
        spark.createDataFrame(named, "licence string, text string")
        .select("licence", words_of(F.col("text")).alias("words"))
        .select("licence", "words", bigrams(F.col("words")).alias("pairs"))
        .collect()
    )
    # Of a template's n different bigrams, a match holds at least this share.
    share = least_dice / (2 - least_dice)
    anchors: dict[int, list[tuple[int, int]]] = {}
    for number, row in enumerate(known):
        # Pairs of long words are rarer in other texts.
        letters = {pair: len(a) + len(b) for pair, a, b in zip(row.pairs, row.words, row.words[1:])}
        rarest = sorted(letters, key=letters.get, reverse=True)[: len(letters) - ceil(share * len(letters) - 1e-9) + 1]
        for place, pair in enumerate(row.pairs):
            if pair in rarest:
                anchors.setdefault(pair, []).append((number, place))
    pairs = list(anchors)
    numbers, places = (F.array(*(F.lit([x[k] for x in anchors[p]]) for p in pairs)) for k in (0, 1))
    sizes = F.lit([len(row.pairs) for row in known])

    def stretches(own: Column) -> Column:
        """Where templates may begin in a text with the bigrams `own`."""
        hits = F.array_compact(F.transform(own, lambda pair, i: F.when(pair.isin(pairs), i)))

        def begins(i: Column) -> Column:
            which = F.array_position(F.lit(pairs), F.get(own, i)).cast("int") - 1
            return F.zip_with(
                F.get(numbers, which),
                F.get(places, which),
                lambda number, place: F.struct(number.alias("number"), F.greatest(i - place, F.lit(0)).alias("place")),
            )

        fitting = F.filter(
            F.array_distinct(F.flatten(F.transform(hits, begins))),
            lambda s: F.size(own) - s.place >= share * F.get(sizes, s.number) - 1e-6,
        )
        return F.transform(
            fitting,
            lambda s: F.struct(
                s.number.alias("number"),
                s.place.alias("place"),
                F.array_distinct(F.slice(own, s.place + 1, F.get(sizes, s.number))).alias("own"),
                F.size(own).alias("total"),
            ),
        )

    # The one-element array names the bigrams, so each text is split once.
    found = F.flatten(F.transform(F.array(bigrams(words_of(F.col("text")))), stretches))
    compared = spark.createDataFrame(
        [(i, row.licence, list(dict.fromkeys(row.pairs)), len(row.words)) for i, row in enumerate(known)],
        "number int, licence string, template array<long>, n_words int",
    )
    alike = 2 * F.size(F.array_intersect("own", "template")) / (F.col("total") + F.size("template"))
    return (
        documents.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
        .select("doc_id", "text", F.inline(found))
        .join(F.broadcast(compared), "number")
        .withColumn("dice", dice(F.col("own"), F.col("template")))
        .where(F.col("dice") >= least_dice)
        .select("doc_id", "place", "dice", "licence", "n_words", line_of("text", "place").alias("line"), alike.alias("alike"))
        .groupBy("doc_id", "place")
        .agg(F.max(F.struct("dice", "licence", "n_words", "line", "alike")).alias("best"))
        .groupBy("doc_id", "best.licence")
        .agg(
            F.max(F.struct("best.dice", (-F.col("place")).alias("before"), "best.n_words")).alias("first"),
            F.count_distinct("best.line").alias("n_lines"),
            (F.max("best.alike") >= least_dice).alias("whole_text"),
        )
        .select("doc_id", "licence", "first.dice", (-F.col("first.before")).alias("place"), "first.n_words", "n_lines", "whole_text")
    )


def line_of(text: str, place: str) -> Column:
    """The number of the line that holds the word at `place`."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("line"))
    return F.aggregate(
        F.split(text, "\n"),
        start,
        lambda at, line: F.when(
            at.words <= F.col(place), F.struct((at.words + F.size(words_of(line))).alias("words"), (at.line + 1).alias("line"))
        ).otherwise(at),
        lambda at: at.line,
    )
