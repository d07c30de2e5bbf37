"""Find licence notices in documents, also when words were changed.

Each template is cut into overlapping runs of three words; of every few
neighbouring runs the one with the least hash becomes a fingerprint.  The
fingerprints form an inverted index.  Where a document holds one, the template
is aligned with the words around it, within a band that allows for inserted
and missing words, and reported if enough of its words match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termsmith.llm.textarrays import Texts, Words, batches, chunks

RUN_WORDS = 3
WINDOW = 3
MIN_COVERAGE = 0.8

def _gnu(what: str, name: str, version: str) -> str:
    """The notice that the GNU licences ask authors to put into each file."""
    return f"{what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."


def _gnu_only(what: str, name: str, version: str) -> str:
    return f"{what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} version {version} as published by the Free Software Foundation."


_GNU = {
    "GPL-1.0": ("This program", "General Public License", "1"),
    "GPL-2.0": ("This program", "General Public License", "2"),
    "GPL-3.0": ("This program", "General Public License", "3"),
    "LGPL-2.0": ("This library", "Library General Public License", "2"),
    "LGPL-2.1": ("This library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": ("This library", "Lesser General Public License", "3"),
    "AGPL-3.0": ("This program", "Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_BSD_TERMS = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
_BSD_ADVERTISING = "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization."
_BSD_NAMES = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."

#: Common notices, by SPDX identifier and form.  Look-alikes are listed each, so that none passes for another.
TEMPLATES = {
    "Apache-2.0 line": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 notice": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.',
    "ISC notice": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "MIT line": "Released under the MIT License.",
    "MIT notice": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.',
    "MPL-2.0 notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "0BSD notice": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "BSD-2-Clause line": "Licensed under the BSD 2-Clause License.",
    "BSD-2-Clause notice": _BSD_TERMS,
    "BSD-3-Clause line": "Licensed under the BSD 3-Clause License.",
    "BSD-3-Clause notice": f"{_BSD_TERMS} 3. {_BSD_NAMES}",
    "BSD-4-Clause notice": f"{_BSD_TERMS} {_BSD_ADVERTISING} 4. {_BSD_NAMES}",
    "BSL-1.0 notice": "Distributed under the Boost Software License, Version 1.0.",
    "CC0-1.0 line": "Licensed under CC0 1.0.",
    "EPL-1.0 notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    "EPL-2.0 notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "MPL-1.1 notice": 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License.',
    "Unlicense notice": "This is free and unencumbered software released into the public domain.",
    **{f"{spdx} line": f"This work is licensed under the GNU {name}, version {version}." for spdx, (_, name, version) in _GNU.items()},
    **{f"{spdx} notice": _gnu(*about) for spdx, about in _GNU.items()},
    **{f"{spdx}-only notice": _gnu_only(*about) for spdx, about in _GNU.items()},
    **{f"CC-{kind}-{version} line": f"Licensed under CC {kind} {version}." for kind in _CREATIVE_COMMONS for version in ("1.0", "2.0", "2.5", "3.0", "4.0")},
    **{f"CC-{kind}-4.0 notice": f"This work is licensed under a Creative Commons {name} 4.0 International License." for kind, name in _CREATIVE_COMMONS.items()},
    **{f"CC-{kind}-3.0 notice": f"This work is licensed under a Creative Commons {name} 3.0 Unported License." for kind, name in _CREATIVE_COMMONS.items()},
}

#: Letters, digits and all bytes beyond ASCII.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def words_of(texts: Texts) -> Words:
    return texts.words(fold_case=True, inside=_IN_WORD)


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Most template words matched in order near the diagonal, and the first and last document word matched.

    Word i of the template may match words i + shift - band to i + shift + band.
    Among equal matches the one that spans fewest words wins.
    """
    width = 2 * band + 1
    best: list[tuple[int, int, int, int]] = [(0, 0, -1, -1)] * (width + 1)  # matches, minus the span, first, last
    for i, word in enumerate(template):
        row: list[tuple[int, int, int, int]] = []
        for k in range(width):
            at = i + shift - band + k
            top = max(best[k + 1], row[-1]) if row else best[1]
            if 0 <= at < len(words) and words[at] == word:
                matches, _, first, _ = best[k]
                first = at if first < 0 else first
                top = max(top, (matches + 1, first - at, first, at))
            row.append(top)
        best = [*row, (0, 0, -1, -1)]
    matches, _, first, last = max(best)
    return matches, first, last


class TemplateIndex:
    """Winnowed fingerprints of templates and where each occurs."""

    def __init__(self, templates: dict[str, str]):
        self.names = [*templates]
        self.words, marks, places = [], [], []
        for number, text in enumerate(templates.values()):
            found = words_of(next(chunks(pa.array([text]))))
            self.words.append(found.hashes)
            _, runs = found.windows(min(RUN_WORDS, len(found.hashes)))
            chosen = {at + int(runs[at : at + WINDOW].argmin()) for at in range(max(1, len(runs) - WINDOW + 1))}
            marks += [runs[at] for at in chosen]
            places += [(number, at) for at in chosen]
        order = np.argsort(np.array(marks, np.uint64), kind="stable")
        self.marks, self.places = np.array(marks, np.uint64)[order], np.array(places)[order]

    def notices(self, words: np.ndarray, hits: list[tuple[int, int]], min_coverage: float) -> list[tuple[int, int, int, int]]:
        """(template, matches, first word, last word) from hits (word, mark); none overlap.

        Of overlapping finds the one with the most matched words beyond those
        that its template misses stays: the best covered among look-alikes,
        and a whole notice before a line inside it.
        """
        found, tried = set(), set()
        for at, mark in hits:
            for template, place in self.places[mark : np.searchsorted(self.marks, self.marks[mark], "right")].tolist():
                band = 2 + len(self.words[template]) // 10
                if (template, at - place) in tried:
                    continue
                tried.add((template, at - place))
                matches, first, last = align(self.words[template], words, at - place, band)
                if matches >= min_coverage * len(self.words[template]):
                    found.add((template, matches, first, last))
        kept: list[tuple[int, int, int, int]] = []
        for one in sorted(found, key=lambda f: (len(self.words[f[0]]) - 2 * f[1], f[3] - f[2], f[2], f[0])):
            if all(one[3] < other[2] or one[2] > other[3] for other in kept):
                kept.append(one)
        return sorted(kept, key=lambda f: f[2])


def find_licenses(documents: DataFrame, templates: dict[str, str] = TEMPLATES, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """A row for each notice in documents (doc_id, text): doc_id, license, coverage, start, end.

    coverage is the share of the template's words that match; start and end
    are code points, end exclusive.  Null and empty texts hold no notice, and
    repeated rows are searched each.
    """
    index = TemplateIndex(templates)

    def scan(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in batches(parts):
            words = words_of(texts)
            starts, runs = words.windows(RUN_WORDS)
            marks = np.minimum(np.searchsorted(index.marks, runs), len(index.marks) - 1)
            hit = np.flatnonzero(index.marks[marks] == runs)
            text = np.searchsorted(words.bounds, starts[hit], "right") - 1
            found = []
            for i in np.unique(text):
                low, high = words.bounds[i], words.bounds[i + 1]
                hits = [(int(at - low), int(mark)) for at, mark in zip(starts[hit[text == i]], marks[hit[text == i]], strict=True)]
                points = np.cumsum((texts.data[texts.offsets[i] : texts.offsets[i + 1]] & 0xC0) != 0x80)
                for template, matches, first, last in index.notices(words.hashes[low:high], hits, min_coverage):
                    start, end = words.starts[low + first] - texts.offsets[i], words.ends[low + last] - texts.offsets[i]
                    found.append((rows.column("doc_id")[int(i)].as_py(), index.names[template], matches / len(index.words[template]), int(points[start]) - 1, int(points[end - 1])))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["doc_id", "license", "coverage", "start", "end"])

    return documents.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(scan, "doc_id long, license string, coverage double, start long, end long")
