"""Find licence notices in texts and say how much of each notice is there, and where.

Templates and texts are fingerprinted by winnowing: of every few neighbouring
word runs the one with the smallest hash is kept, so a shared passage keeps the
same fingerprints on both sides. An inverted index of the templates' fingerprints
turns those of a text into candidates, and a banded alignment around the place
they suggest measures the coverage. Templates are the short notices that refer to a
licence and, for short licences, their whole texts. Machine-readable SPDX lines are
read as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.alignment import PUNCTUATION, WordCodes, align
from flowmetrics.llm.text import gram_hashes, utf8, words

BSD_START = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
BSD_CLAUSES = (
    f"{BSD_START}: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the"
)

BSD_ENDORSEMENT = "distribution. Neither the name of the copyright holder nor the names of its contributors may be used to _endorse_ or _promote_ products derived from this software without specific prior written permission"
BSD_DISCLAIMER = (
    "THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, "
    "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL "
    "THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
    "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) "
    "ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE"
)
MIT_TEXT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and _associated_ documentation files "
    "(the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
    "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software. THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT "
    "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS "
    "OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING "
    "FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE"
)
ISC_TEXT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose _with_ _or_ _without_ _fee_ is hereby granted, provided "
    "that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED AS IS AND THE AUTHOR DISCLAIMS "
    "ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR "
    "BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
    "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
    "PERFORMANCE OF THIS SOFTWARE"
)

#: Names of the GNU licences with their versions.
GNU = (
    ("GPL", "_GNU_ _General_ _Public_ License", ("2", "3")),
    ("LGPL", "_GNU_ _Lesser_ _General_ _Public_ License", ("2.1", "3")),
    ("LGPL", "_GNU_ _Library_ _General_ _Public_ License", ("2",)),
    ("AGPL", "_GNU_ _Affero_ _General_ _Public_ License", ("3",)),
)
GNU_NOTICES = (
    ("only", "Licensed under the {name}, version _{version}_"),
    ("only", "under the terms of the {name} version _{version}_ as published by the Free Software Foundation"),
    ("only", "under the terms of the {name} as published by the Free Software Foundation, version _{version}_ of the License"),
    ("only", "{name} _v{version}_"),
    ("only", "{name} _v{version}.0_"),
    ("or-later", "{name} _v{version}_ or _later_"),
    ("or-later", "{name} _v{version}.0_ or _later_"),
    ("or-later", "Licensed under the {name}, version _{version}_ or _later_"),
    ("or-later", "This work is licensed under the {name}, version _{version}_ or _later_"),
    ("or-later", "Licensed under the {name}, version _{version}_ or (at your option) any _later_ version"),
    ("or-later", "This work is licensed under the {name}, version _{version}_ or (at your option) any _later_ version"),
    ("or-later", "under the terms of the {name} as published by the Free Software Foundation, either version _{version}_ of the License, or (at your option) any _later_ version"),
)

#: SPDX identifiers with the notices by which texts refer to the licences. Words between
#: underscores tell licences apart: they must be there, and neighbours among them side by side.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the Apache License, Version _2.0_"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and _associated_ documentation files"),
    ("GPL-2.0-only", "This work is licensed under the _GNU_ _General_ Public License, version _2_"),
    ("GPL-3.0-only", "This work is licensed under the _GNU_ _General_ Public License, version _3_"),
    ("GPL-2.0-or-later", "either version _2_ of the License, or (at your option) any later version"),
    ("GPL-3.0-or-later", "either version _3_ of the License, or (at your option) any later version"),
    ("LGPL-2.1-or-later", "either version _2.1_ of the License, or (at your option) any later version"),
    ("BSD-3-Clause", BSD_START),  # all BSD licences begin so; this one is meant when no clauses follow
    ("BSD-2-Clause", f"{BSD_CLAUSES} _distribution_. _THIS_ _SOFTWARE_ _IS_ _PROVIDED_ BY"),
    ("BSD-3-Clause", f"{BSD_CLAUSES} {BSD_ENDORSEMENT}"),
    ("BSD-4-Clause", f"{BSD_CLAUSES} distribution. All _advertising_ materials mentioning features or use of this software must display the following acknowledgement"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose _with_ _or_ _without_ _fee_ is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Unlicense", "This is free and _unencumbered_ software released into the public domain"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. _2.0_"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons _Attribution_ _4.0_ International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons _Attribution-ShareAlike_ _4.0_ International License"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons _Attribution-NonCommercial_ _4.0_ International License"),
    ("MIT", "under the _MIT_ License"),
    ("MIT", "under the terms of the _MIT_ License"),
    ("Apache-2.0", "under the _Apache_ License _2.0_"),
    ("Apache-2.0", "under the terms of the _Apache_ License, Version _2.0_"),
    ("MIT", MIT_TEXT),
    ("ISC", ISC_TEXT),
    ("BSD-2-Clause", f"{BSD_CLAUSES} _distribution_. _THIS_ _SOFTWARE_ _IS_ _PROVIDED_ BY {BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{BSD_CLAUSES} {BSD_ENDORSEMENT}. THIS SOFTWARE IS PROVIDED BY {BSD_DISCLAIMER}"),
    *(
        (f"{short}-{version if '.' in version else version + '.0'}-{kind}", notice.format(name=name, version=version))
        for short, name, versions in GNU
        for version in versions
        for kind, notice in GNU_NOTICES
    ),
)

#: A tag that names a file's licence, or several joined by AND, OR and WITH.
SPDX_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9][\w.+-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][\w.+-]*\)*)*)", re.ASCII)

#: What is left of the marks that begin or end a comment's lines, without the punctuation around words.
COMMENT_MARKS = (b"", b"/", b"//", b"-", b"--", b"%")


@dataclass(frozen=True)
class Winnowing:
    """Words in a run, runs in a window, alignment band, and the least share of a notice that counts.

    Every shared passage of ``run + window - 1`` words or more leaves a common fingerprint.
    """

    run: int = 3
    window: int = 2
    band: int = 8
    least_coverage: float = 0.85


def fingerprints(codes: np.ndarray, rules: Winnowing) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes and their word positions; a text shorter than a window keeps its smallest."""
    hashes = gram_hashes(codes.view(np.uint64), rules.run)
    if not len(hashes):
        return hashes, np.zeros(0, np.int64)
    width = min(rules.window, len(hashes))
    windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
    at = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
    return hashes[at], at


class Notices:
    """The templates as numbers, with the inverted index of their fingerprints."""

    def __init__(self, templates: tuple[tuple[str, str], ...], rules: Winnowing):
        self.names = [name for name, _ in templates]
        self.vocabulary: dict[bytes, int] = {}
        self.codes: list[np.ndarray] = []
        self.required: list[list[int]] = []
        self.index: dict[int, list[tuple[int, int]]] = {}
        for number, (_, notice) in enumerate(templates):
            tokens = [(token, word.startswith(b"_")) for word in words(notice.encode()) if (token := word.strip(PUNCTUATION))]
            codes = np.array([self.vocabulary.setdefault(token, len(self.vocabulary) + 1) for token, _ in tokens], np.int64)
            self.codes.append(codes)
            self.required.append([at for at, (_, marked) in enumerate(tokens) if marked])
            for value, at in zip(*fingerprints(codes, rules)):
                self.index.setdefault(int(value), []).append((number, int(at)))
        self.hashes = np.array(sorted(self.index), np.uint64)
        self.vocabulary |= dict.fromkeys(COMMENT_MARKS, -1)

    def tells_apart(self, number: int, places: dict[int, int]) -> bool:
        """Whether a match has the template's required words, and neighbours among them side by side."""
        required = self.required[number]
        return all(at in places for at in required) and all(places[b] - places[a] == 1 for a, b in zip(required, required[1:]) if b - a == 1)


def find_notices(text: bytes | None, notices: Notices, numbers: WordCodes, rules: Winnowing) -> list[tuple[str, float, int, int]]:
    """(licence, coverage, first word, end word) of one text's notices, in order; of those that overlap the one covering most words."""
    codes = numbers.of(words(text))
    kept_words = np.flatnonzero(codes != -1)
    codes = codes[kept_words]
    known = codes != 0
    if len(codes) < rules.run or not (known[2:] & known[1:-1] & known[:-2]).any():
        return []
    hashes, places = fingerprints(codes, rules)
    hit = np.isin(hashes, notices.hashes)
    tried, found = set(), []
    for value, at in zip(hashes[hit].tolist(), places[hit].tolist()):
        for number, place in notices.index[value]:
            diagonal, pattern = at - place, notices.codes[number]
            if (number, diagonal) in tried:
                continue
            tried.add((number, diagonal))
            start = max(diagonal - rules.band, 0)
            match = align(pattern, codes[start : diagonal + len(pattern) + rules.band + 1], diagonal - start - rules.band, diagonal - start + rules.band)
            if match and match.equal >= rules.least_coverage * len(pattern) and notices.tells_apart(number, match.places):
                found.append((match.equal, match.equal / len(pattern), notices.names[number], start + match.text[0], start + match.text[1]))
    kept: list[tuple[str, float, int, int]] = []
    for _, coverage, name, first, end in sorted(found, key=lambda x: (-x[1] * x[0], x[2], x[3])):
        if all(end <= other[2] or first >= other[3] for other in kept):
            kept.append((name, coverage, first, end))
    return [(name, coverage, int(kept_words[first]), int(kept_words[end - 1]) + 1) for name, coverage, first, end in sorted(kept, key=lambda x: x[2])]


def scan_licenses(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES, rules: Winnowing = Winnowing()) -> DataFrame:
    """One row for each notice in each text: the id, ``license``, ``coverage``, and ``start`` and ``end`` in characters.

    Case and punctuation around words don't matter. Null and empty texts have no
    notices and give no rows; repeated rows give theirs each; a null id stays null.
    Other columns are ignored. Ids are integers. Short notices need nearly all of
    their words, as the licences' names differ in one. An SPDX line gives the licence
    expression it states, with full coverage.
    """
    notices = Notices(templates, rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordCodes(notices.vocabulary)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = find_notices(text, notices, numbers, rules)
                if found or text and b"SPDX-License-Identifier:" in text:
                    content = text.decode("utf-8", "replace")
                    spans = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", content)]
                    rows += [(key, name, coverage, spans[first][0], spans[end - 1][1]) for name, coverage, first, end in found]
                    rows += [(key, tag[1].rstrip("."), 1.0, tag.start(), tag.end()) for tag in SPDX_TAG.finditer(content)]
            if rows:
                kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=["id", "license", "coverage", "start", "end"])

    found = texts.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text")).mapInArrow(scan, "id long, license string, coverage double, start long, end long")
    return found.withColumnRenamed("id", id_col)
