"""Licence notices inside documents, found by their likeness to templates.

Text and templates are compared as sets of word pairs by the Dice coefficient,
2 * common / (pairs of the passage + pairs of the template). A passage of the
wrong size can't reach the threshold, so most are dropped before any comparison.
"""
from __future__ import annotations

from collections.abc import Iterator, Mapping
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planscope.llm.text_arrays import PUNCTUATION, shingles, slices, utf8, words
from planscope.sources.tables import read_table

_TEXTS = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
        SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
        OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "BSD": [
        "Licensed under the BSD License.",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
        """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity that
        creates, contributes to the creation of, or owns Covered Software.""",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means.""",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "all-rights-reserved": ["All rights reserved."],
}

#: Licences of the GNU family: identifier, name, version, and the date in the heading of the full text.
_GNU = [
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
]


def _gnu_texts(name: str, version: str, date: str) -> list[str]:
    """Short notices, the notice for source files, and how the full text begins."""
    return [
        f"This work is licensed under the GNU {name} Public License, version {version}.",
        f"Licensed under the GNU {name} Public License, version {version}.",
        f"""you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free
        Software Foundation, either version {version} of the License, or (at your option) any later version.""",
        f"""GNU {name.upper()} PUBLIC LICENSE Version {version}, {date} Copyright (C) Free Software Foundation, Inc. Everyone is
        permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.""",
    ]


#: Identifiers in a machine-readable licence line, where they aren't our own.
_LINE_NAMES = {"BSD": ["BSD-2-Clause", "BSD-3-Clause"], "all-rights-reserved": []}

_ALL_TEXTS = _TEXTS | {name: _gnu_texts(*rest) for name, *rest in _GNU}

#: Licence identifier and the texts that announce it.
TEMPLATES: dict[str, list[str]] = {
    name: [*texts, *(f"SPDX-License-Identifier: {line}" for line in _LINE_NAMES.get(name, [name]))] for name, texts in _ALL_TEXTS.items()}


def _notices(at: np.ndarray, pairs: np.ndarray, times: np.ndarray, size: int, threshold: float) -> list[tuple[int, int]]:
    """Stretches (first hit, hit after the last) of one run that are each like the template, the likeliest first.

    ``at`` has the places of the run's word pairs, ``times`` how often the template has each of them. Among the
    stretches that reach the threshold the best is chosen with repeated pairs counted as often as the template has
    them, so that a notice isn't cut short at a pair that it holds twice.
    """
    longest = int((2 - threshold) / threshold * size)
    total = max(size, int(times[np.unique(pairs, return_index=True)[1]].sum()))
    order = np.argsort(pairs, kind="stable")
    place = np.arange(len(pairs))

    def earlier(n: np.ndarray) -> np.ndarray:
        """The hit with the same pair ``n`` occurrences before each, or -1."""
        source = place - n[order]
        same = (source >= 0) & (pairs[order[np.maximum(source, 0)]] == pairs[order])
        found = np.empty(len(pairs), np.int64)
        found[order] = np.where(same, order[np.maximum(source, 0)], -1)
        return found

    once, often = earlier(np.ones(len(pairs), np.int64)), earlier(times)
    found, open_parts = [], [(0, len(at))]
    while open_parts:
        b, e = open_parts.pop()
        reach = np.minimum(np.searchsorted(at, at[b:e] + longest), e)
        starts = b + np.flatnonzero(reach - np.arange(b, e) >= threshold / (2 - threshold) * size)
        best = []
        width = min(longest, e - b)
        for some in np.array_split(starts, len(starts) * width // (1 << 20) + 1) if len(starts) else []:
            hits = some[:, None] + np.arange(width)
            inside = hits < reach[some - b][:, None]
            hits = np.minimum(hits, e - 1)
            span = at[hits] - at[some][:, None] + 1
            score = 2 * np.cumsum(once[hits] < some[:, None], axis=1) / (span + size)
            like = 2 * np.cumsum(often[hits] < some[:, None], axis=1) / (span + total)
            like[~inside | (score < threshold)] = 0
            last = width - 1 - like[:, ::-1].argmax(axis=1)
            top = like[np.arange(len(some)), last]
            best += [(-t, i, i + n + 1) for t, i, n in zip(top.tolist(), some.tolist(), last.tolist()) if t > 0]
        taken = np.zeros(e - b + 1, bool)
        for _, i, j in sorted(best, key=lambda x: (x[0], x[1] - x[2], x[1])):
            if not taken[i - b : j - b].any():
                taken[i - b : j - b] = True
                found.append((i, j))
        if best:  # what overlapped a better one may still hold a notice beside it
            edges = np.flatnonzero(np.diff(np.concatenate([[True], taken[:-1], [True]]))) + b
            open_parts += zip(edges[::2].tolist(), edges[1::2].tolist())
    return found


def _telling_pairs(pairs: list[np.ndarray], names: list[str], threshold: float) -> list[list[np.ndarray]]:
    """For each template the sets of word pairs that tell it from one of another licence.

    Only sets that a passage like the template could lack altogether are listed.
    """
    result = []
    for own, name in zip(pairs, names):
        most = (2 - 2 * threshold) / (2 - threshold) * len(own) + 1e-9
        others = [np.setdiff1d(own, other) for other, rival in zip(pairs, names) if rival != name]
        result.append([np.array(p, np.uint64) for p in sorted({tuple(o.tolist()) for o in others if 0 < len(o) <= most})])
    return result


def find_licenses(docs: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES, threshold: float = 0.8, gap: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per licence notice: the document's id, ``license``, ``score`` (Dice), ``start_byte`` and ``end_byte`` (UTF-8).

    A passage is a run of word pairs that a template has, with at most ``gap``
    others in between, or, if the whole run isn't like the template, each stretch of it that is: notices may
    follow each other directly. Case, punctuation and line breaks don't count. Of
    licences that differ in a few words, such as two versions of one, a passage must have a word pair that tells the
    one from the other. Of
    overlapping passages the one of the highest score stays, then the longest,
    then the first licence by name; what another licence's notice leaves of a run is searched again. Texts without a notice, empty or null, give no row.
    """
    names = [(name, text) for name in sorted(templates) for text in templates[name]]
    found = words(*utf8(pa.array([text for _, text in names])), PUNCTUATION)
    at, pairs = shingles(found, 2)
    entries, repeats = np.unique(np.column_stack([pairs, found.doc[at].astype(np.uint64)]), axis=0, return_counts=True)
    keys, owner = entries[:, 0], entries[:, 1].astype(np.int64)
    known, size = np.unique(keys), np.bincount(owner, minlength=len(names))
    shortest, longest = threshold / (2 - threshold), (2 - threshold) / threshold
    own_keys = [keys[owner == i] for i in range(len(names))]
    telling = _telling_pairs(own_keys, [name for name, _ in names], threshold)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text = words(*utf8(batch.column("text")), PUNCTUATION)
            at, pairs = shingles(text, 2)
            place = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            hit = known[place] == pairs
            at, pairs = at[hit], pairs[hit]
            rows, runs = [], {}

            def score_run(i: int, a: np.ndarray, p: np.ndarray) -> None:
                """Adds the notices in one run of template ``i``."""
                span = a[-1] - a[0] + 1
                whole = 2 * len(np.unique(p)) / (span + size[i])
                if span <= longest * size[i] and whole >= threshold:
                    parts = [(0, len(a))]
                else:
                    parts = _notices(a, p, repeats[owner == i][np.searchsorted(own_keys[i], p)], size[i], threshold)
                for b, e in parts:
                    if not all(np.isin(some, p[b:e]).any() for some in telling[i]):
                        continue
                    n = a[e - 1] - a[b] + 1
                    heappush(rows, (-2 * len(np.unique(p[b:e])) / (n + size[i]), -n, names[i][0], int(a[b]), int(a[e - 1]) + 2, i))
                    runs[i, int(a[b]), int(a[e - 1]) + 2] = a[b:e], p[b:e]

            present = np.bincount(owner[np.isin(keys, pairs)], minlength=len(names))
            for i in np.flatnonzero((present > 0) & (present >= shortest * size)).tolist():
                own = np.isin(pairs, own_keys[i])
                a, p = at[own], pairs[own]
                new = np.ones(len(a), bool)
                new[1:] = (np.diff(a) > gap + 1) | (text.doc[a[1:]] != text.doc[a[:-1]])
                begin = np.flatnonzero(new)
                end = np.append(begin[1:], len(a))
                fits = end - begin >= shortest * size[i]
                for b, e in zip(begin[fits], end[fits]):
                    score_run(i, a[b:e], p[b:e])
            best, taken = [], np.full(len(text.hash), -1)  # the template whose notice has each word
            while rows:
                score, _, name, start, stop, i = heappop(rows)
                others = {names[t][0] for t in np.unique(taken[start:stop]).tolist() if t >= 0}
                if not others:
                    taken[start:stop] = i
                    best.append((text.doc[start], name, -score, text.start[start], text.stop[stop - 1]))
                elif name not in others:
                    a, p = runs[i, start, stop]
                    free = (taken[a] < 0) & (taken[a + 1] < 0)
                    for part in np.split(np.arange(len(a)), np.flatnonzero(np.diff(free)) + 1):
                        if free[part[0]] and len(part) >= shortest * size[i]:
                            score_run(i, a[part], p[part])
            _, offsets = utf8(batch.column("text"))
            doc, name, score, start, stop = zip(*sorted(best)) if best else [()] * 5
            base = offsets[list(doc)] if best else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(doc, pa.int64())), pa.array(name, pa.string()), pa.array(score, pa.float64()), pa.array(np.array(start, np.int64) - base), pa.array(np.array(stop, np.int64) - base)],
                names=["id", "license", "score", "start_byte", "end_byte"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, license string, score double, start_byte long, end_byte long").withColumnRenamed("id", id_column)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))
