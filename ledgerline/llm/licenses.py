"""Finding licence texts and notices in documents.

Each template is reduced to winnowed fingerprints: of every few neighbouring
word runs, the one with the smallest hash.  An inverted index maps fingerprints
to their places in the templates.  A text that shares a run of five words with
a template always shares a fingerprint, which also tells where the template
would begin.  Short notices are looked for by every run of two words, as one
changed word can spoil all longer runs.  Punctuation around words is ignored.  There, words of text and template are aligned within a narrow
band, which tolerates changed, missing and added words, and gives the share of
the template that matched and its span in the text.
"""

from __future__ import annotations

import pkgutil
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import mix64, numbered_keys, split_words, text_bytes, text_slices

RUN_WORDS = 3
WINDOW = 3
BAND = 8
LEAST_COVERAGE = 0.7
#: Templates of up to so many words are looked for by all their runs of two words.
SHORT = 16

_GNU_NOTICE = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free"
    " Software Foundation, either version {} of the License, or (at your option) any later version."
)
_GNU_WORK = "This work is licensed under the {}, version {}."
_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of"
    " conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,"
    " this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_THIRD = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission."
)
_BSD_END = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,'
    " INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE"
    " DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,"
    " SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR"
    " SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,"
    " WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE"
    " OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_GNU = {
    "GPL-2.0": ("program", "GNU General Public License", "2"),
    "GPL-3.0": ("program", "GNU General Public License", "3"),
    "LGPL-2.0": ("library", "GNU Library General Public License", "2"),
    "LGPL-2.1": ("library", "GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("program", "GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("program", "GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _whole_text(name: str) -> str:
    return pkgutil.get_data(__package__, f"license_texts/{name}.txt").decode()


#: Public licence notices and whole licence texts, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with'
        " the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        _whole_text("Apache-2.0"),
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation'
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
        " permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright"
        " notice and this permission notice shall be included in all copies or substantial portions of the Software. THE"
        ' SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE'
        " WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS"
        " OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR"
        " OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "BSD-2-Clause": [_BSD_START + _BSD_END],
    "BSD-3-Clause": [_BSD_START + _BSD_THIRD + _BSD_END],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS"
        ' PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED'
        " WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,"
        " OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION"
        " OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ],
    "MPL-1.1": [_whole_text("MPL-1.1")],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
        " distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        _whole_text("MPL-2.0"),
    ],
}
for _name, (_what, _title, _version) in _GNU.items():
    TEMPLATES[_name] = [_GNU_WORK.format(_title, _version), _GNU_NOTICE.format(_what, _title, _version)]
    if _name != "AGPL-3.0":
        TEMPLATES[_name].append(_whole_text(_name))
for _short, _title in _CREATIVE_COMMONS.items():
    TEMPLATES[f"CC-{_short}-4.0"] = [
        f"Licensed under CC {_short} 4.0.",
        f"This work is licensed under a Creative Commons {_title} 4.0 International License.",
    ]

#: Words that tell a licence from its relatives: of each group, one run must be in the matched span.
MARKS = {
    "Apache-2.0": [["version 2.0", "license 2.0"], ["apache license"]],
    "MIT": [["mit license", "permission notice"]],
    "BSD-3-Clause": [["endorse or promote products"]],
    "ISC": [["permission notice"]],
    "MPL-1.1": [["mozilla public license"], ["1.1"]],
    "MPL-2.0": [["mozilla public license"], ["2.0"]],
    **{k: [[f"{title} version {v}", f"{title} as published"], [f"version {v}"]] for k, (_, title, v) in _GNU.items()},
    **{f"CC-{short}-4.0": [[f"cc {short} 4.0", f"{title} 4.0"]] for short, title in _CREATIVE_COMMONS.items()},
}


def has_run(words: np.ndarray, run: np.ndarray) -> bool:
    n = len(words) - len(run) + 1
    return n > 0 and bool(np.logical_and.reduce([words[k : k + n] == word for k, word in enumerate(run)]).any())


def most_matches(text: np.ndarray, template: np.ndarray, start: int, band: int) -> int:
    """No alignment within ``band`` words of ``text[start:]`` matches more of the template's words than this."""
    matched = np.zeros(len(template), dtype=bool)
    for first in range(start - band, start + band + 1):
        a, b = max(0, -first), min(len(template), len(text) - first)
        if a < b:
            matched[a:b] |= text[first + a : first + b] == template[a:b]
    return int(matched.sum())


def word_pairs(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of two words."""
    first, second = numbered_keys(2, 9)
    return mix64(words[:-1] * first + words[1:] * second)


def fingerprints(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed hashes of word runs and the position of each run's first word."""
    if len(words) < RUN_WORDS:
        return words[:0], np.zeros(0, dtype=np.int64)
    n = len(words) - RUN_WORDS + 1
    runs = mix64(sum(words[k : k + n] * key for k, key in enumerate(numbered_keys(RUN_WORDS, 8))))
    if n <= WINDOW:
        chosen = np.array([int(runs.argmin())])
    else:
        chosen = np.unique(np.arange(n - WINDOW + 1) + np.lib.stride_tricks.sliding_window_view(runs, WINDOW).argmin(axis=1))
    return runs[chosen], chosen


def align(text: np.ndarray, template: np.ndarray, start: int, band: int) -> tuple[int, int, int]:
    """Most words that match in order, keeping within ``band`` words of ``text[start:]``; also their first and last position."""
    width = 2 * band + 1
    before = [(0, 0, -1)] * (width + 1)  # matches, minus the first position, last position
    for i, word in enumerate(template.tolist()):
        row, left = [], (0, 0, -1)
        for d in range(width):
            at = start + i + d - band
            best = max(before[d + 1], left)  # skip the template's word, or the text's
            if 0 <= at < len(text) and int(text[at]) == word:
                n, first, _ = before[d]
                best = max(best, (n + 1, first if n else -at, at))
            row.append(best)
            left = best
        before = [*row, (0, 0, -1)]
    n, first, last = max(before)
    return n, -first, last


def _scan(shared):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, texts = shared.value
        templates = split_words(pa.array(texts), trim=True)
        runs = [run for name in names for group in MARKS.get(name, []) for run in group]
        marks = split_words(pa.array(runs, type=pa.string()), trim=True)
        hashed = {run: marks.hashes[a:b] for run, a, b in zip(runs, marks.bounds[:-1], marks.bounds[1:])}
        cut = [templates.hashes[a:b] for a, b in zip(templates.bounds[:-1], templates.bounds[1:])]
        index: dict[int, list[tuple[int, int]]] = {}
        for k, words in enumerate(cut):
            pairs = word_pairs(words)
            for value, at in zip(pairs, range(len(pairs))) if len(words) <= SHORT else zip(*fingerprints(words)):
                index.setdefault(int(value), []).append((k, int(at)))
        keys = np.array(sorted(index), dtype=np.uint64)
        for batch in text_slices(batches, "text", 4 << 20):
            words = split_words(batch["text"], trim=True)
            pairs, (values, places) = word_pairs(words.hashes), fingerprints(words.hashes)
            hit, paired = np.isin(values, keys), np.flatnonzero(np.isin(pairs, keys))
            values, places = np.append(values[hit], pairs[paired]), np.append(places[hit], paired)
            starts: dict[tuple[int, int], set[int]] = {}
            for value, at, row in zip(values.tolist(), places.tolist(), (np.searchsorted(words.bounds, places, side="right") - 1).tolist()):
                for k, offset in index[value]:
                    starts.setdefault((row, k), set()).add(at - offset)
            found: dict[int, list[tuple]] = {}
            for (row, k), begins in starts.items():
                first_word, last_word = words.bounds[row], words.bounds[row + 1]
                last, band = None, min(BAND, len(cut[k]) // 2)  # a short notice may follow itself closely
                for begin in sorted(begins):
                    if last is not None and begin - last <= band:
                        continue  # the same occurrence, shifted by changed words
                    text = words.hashes[first_word:last_word]
                    if most_matches(text, cut[k], begin - first_word, band) < LEAST_COVERAGE * len(cut[k]):
                        continue
                    last = begin
                    n, a, b = align(text, cut[k], begin - first_word, band)
                    named = all(any(has_run(text[a : b + 1], hashed[run]) for run in group) for group in MARKS.get(names[k], []))
                    if n >= LEAST_COVERAGE * len(cut[k]) and named:
                        found.setdefault(row, []).append((n, n / len(cut[k]), first_word + a, first_word + b, names[k]))
            rows = []
            offsets = text_bytes(batch["text"])[1] if found else None
            for row, matches in found.items():
                doc_id, text = batch["doc_id"][row].as_py(), batch["text"][row].as_py().encode()
                offset = int(offsets[row])
                taken: list[tuple[int, int]] = []
                for n, coverage, a, b, name in sorted(matches, key=lambda m: (-m[0], m[2], m[4])):
                    if all(b < x or a > y for x, y in taken):  # the longest match explains a place
                        taken.append((a, b))
                        span = [len(text[: int(p) - offset].decode(errors="ignore")) for p in (words.starts[a], words.ends[b])]
                        rows.append((doc_id, name, n, coverage, *span))
            if rows:
                types = (pa.int64(), pa.string(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), types)], names=FOUND_NAMES)

    return scan


FOUND_NAMES = ["doc_id", "license", "matched_words", "coverage", "start", "end"]


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """Occurrences of licence texts: ``doc_id, license, matched_words, coverage, start, end``.

    ``docs`` needs ``doc_id`` (whole numbers) and ``text``; other columns are
    ignored.  ``coverage`` is the share of the template's words found in order,
    0.7 at least; ``start`` and ``end`` are code points, the end exclusive.
    Where templates overlap in a text, the one with most matched words counts.
    A licence is only named where the words that tell it from its relatives are
    there (``MARKS``).
    Texts without a match, null texts among them, give no row.
    """
    listed = [(name, text) for name, texts in templates.items() for text in texts]
    shared = docs.sparkSession.sparkContext.broadcast(tuple(zip(*listed)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_scan(shared), "doc_id long, license string, matched_words long, coverage double, start long, end long")
