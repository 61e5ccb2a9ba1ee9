"""Find licence notices and licence texts.

A text is read as lower-case words, across its line ends. Every window as long as
a template, every line and the text as a whole are compared with the template by
the Dice coefficient of their word bigrams: twice the shared bigrams over the sum
of both counts. To reach a coefficient t, a passage must share at least
t / (2 - t) of the template's bigrams, so only places where that many lie close
together are compared.

A full licence text is known by a passage that no other licence has.

Each row is judged on its own: no shuffle, and templates are a fixed short list.

Edge cases: a NULL or empty text has no licences. Where passages that fit several
templates overlap, the best one counts; ties go to the template listed first. A
passage of one word has no bigrams and fits nothing.
"""

from __future__ import annotations

import math
import re
import sys
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from cadastral.llm.words import table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: SPDX identifier and the wording of a notice or passage; a licence may have several.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-1.0-or-later", "This work is licensed under the GNU General Public License."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1-only", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    # From here on, passages of the full texts.
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "BSD-2-Clause",
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with "
        "the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR "
        "IMPLIED WARRANTIES",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    (
        "Apache-2.0",
        "License shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 "
        "through 9 of this document. Licensor shall mean the copyright owner or entity authorized by the copyright owner "
        "that is granting the License.",
    ),
    ("GPL-3.0-only", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0-only", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-3.0-only", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1-only", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("AGPL-3.0-only", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    (
        "CC0-1.0",
        "To the greatest extent permitted by, but not in contravention of, applicable law, Affirmer hereby overtly, fully, "
        "permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's Copyright",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor means each individual or legal entity"),
)
LEAST = 0.8
TOKEN = re.compile(r"[^\W_]+")


class Templates:
    """Licence templates, found by their bigrams."""

    def __init__(self, templates: tuple[tuple[str, str], ...], least: float):
        self.least = least
        self.known = []
        self.holders: dict[tuple[str, str], list[int]] = {}
        for k, (name, wording) in enumerate(templates):
            words = TOKEN.findall(wording.lower())
            own = set(zip(words, words[1:]))
            # Rounded first, so that a whole number is not raised by the last binary digit.
            self.known.append((name, own, len(words), max(1, math.ceil(round(len(own) * least / (2 - least), 9)))))
            for pair in own:
                self.holders.setdefault(pair, []).append(k)

    def find(self, text: str) -> dict[str, float]:
        """The licences in a text and their best coefficients."""
        words, begins = [], []
        for line in text.lower().split("\n"):
            begins.append(len(words))
            words += TOKEN.findall(line)
        pairs = list(zip(words, words[1:]))
        places: dict[int, list[int]] = {}
        for i in [i for i, pair in enumerate(pairs) if pair in self.holders]:
            for k in self.holders[pairs[i]]:
                places.setdefault(k, []).append(i)
        fits = []
        for k, at in places.items():
            _, own, length, need = self.known[k]
            if len(at) < need:
                continue
            for begin, end in self._passages(at, need, length, begins, len(words)):
                passage = set(pairs[begin : end - 1])
                dice = 2 * len(passage & own) / (len(passage) + len(own))
                if dice >= self.least:
                    fits.append((-dice, k, begin, end))
        found: dict[str, float] = {}
        taken = bytearray(len(words))
        for dice, k, begin, end in sorted(fits):
            if 1 not in taken[begin:end]:
                taken[begin:end] = b"\1" * (end - begin)
                found.setdefault(self.known[k][0], -dice)
        return found

    @staticmethod
    def _passages(at: list[int], need: int, length: int, begins: list[int], n_words: int) -> set[tuple[int, int]]:
        """Passages (begin, end) that hold enough of a template's bigrams, which stand at the places ``at``."""
        passages = {(0, n_words)}
        for first, last in zip(at, at[need - 1 :]):
            if last - first < length - 1:
                passages.add((first, min(first + length, n_words)))
            line = bisect_right(begins, first)
            end = begins[line] if line < len(begins) else n_words
            if last + 1 < end:
                passages.add((begins[line - 1], end))
        return passages


def _scanner(templates: tuple[tuple[str, str], ...], least: float) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates, least)
        for batch in batches:
            found = [known.find(text.as_py() or "") for text in batch.column("text")]
            names = [sorted(f) for f in found]
            scores = [[f[n] for n in sorted(f)] for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.list_(pa.string())), pa.array(scores, pa.list_(pa.float64()))],
                names=["doc_id", "licenses", "scores"],
            )

    return scan


def scan_licenses(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    least: float = LEAST,
) -> DataFrame:
    """(doc_id, licenses, scores) for every document row: identifiers in order and their best coefficients."""
    rows = documents.selectExpr(f"`{doc_id}` AS doc_id", f"`{text}` AS text")
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(_scanner(templates, least), f"doc_id {kind}, licenses array<string>, scores array<double>")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences named in every document."""
    return scan_licenses(table(spark, source_dir, "documents"))
