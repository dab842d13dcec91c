"""Licence notices in texts, found by likeness to templates.

Texts and templates are normalised to words, and stretches of a text are
compared with a template by the Dice coefficient of their word bigrams.  A
stretch can begin and end at any bigram that it shares with the template, so a
notice is found within a sentence too.  To reach the threshold it must hold one
of the template's few telling bigrams; templates are compared only around these.
A short notice must also hold the words that name the licence, and no "not".
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, floor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm.common import table

#: Licences by SPDX identifier, with the ways in which notices name them.
NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the New BSD License"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "EPL-1.0": ("the Eclipse Public License, version 1.0",),
    "EPL-2.0": ("the Eclipse Public License, version 2.0",),
    "Unlicense": ("the Unlicense",),
    "CC0-1.0": ("CC0 1.0", "the Creative Commons CC0 1.0 Universal License"),
    "CC-BY-3.0": ("CC BY 3.0", "a Creative Commons Attribution 3.0 Unported License"),
    "CC-BY-SA-3.0": ("CC BY-SA 3.0", "a Creative Commons Attribution-ShareAlike 3.0 Unported License"),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",
                        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0",
                        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
}
#: Words that put a work under a licence.
FRAMES = ("Licensed under {}", "Released under {}", "Distributed under {}", "Available under {}", "Under the terms of {}",
          "This work is licensed under {}", "This program is licensed under {}")
#: The short names of licences, and how notices use them.
SHORT_NAMES = {
    "Apache-2.0": ("Apache 2.0",), "MIT": ("MIT",), "ISC": ("ISC",), "BSD-2-Clause": ("BSD 2-Clause",),
    "BSD-3-Clause": ("BSD 3-Clause",), "MPL-2.0": ("MPL 2.0", "MPLv2"), "GPL-2.0": ("GPL 2.0", "GPLv2", "GPL v2"),
    "GPL-3.0": ("GPL 3.0", "GPLv3", "GPL v3"), "LGPL-2.1": ("LGPL 2.1", "LGPLv2.1"), "LGPL-3.0": ("LGPL 3.0", "LGPLv3", "LGPL v3"),
    "AGPL-3.0": ("AGPL 3.0", "AGPLv3", "AGPL v3"), "BSL-1.0": ("Boost 1.0",), "EPL-1.0": ("EPL 1.0",), "EPL-2.0": ("EPL 2.0",),
}
SHORT_FRAMES = ("Licensed under {}", "Licensed under the {} license", "Released under the {} license", "{} licensed", "License: {}")
#: Words that don't tell one licence from another.
_COMMON = {"the", "a", "license", "version", "0", "international", "universal", "unported"}
#: Words that turn a notice into its opposite when they stand in it or just before it.
_DENIALS = {"not", "never", "cannot", "isn", "aren", "wasn", "weren"}
_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
    PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
    INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
    LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
    OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
#: Licences whose whole text is short enough to be quoted.
TEXTS = {
    "BSD-2-Clause": f"{_BSD_START} {_BSD_END}",
    "BSD-3-Clause": f"""{_BSD_START} 3. Neither the name of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission.
        {_BSD_END}""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
        EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
        PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
        DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
        CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
        ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
        DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
}
#: What the files of a work under a GNU licence begin with.
_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
    published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
    version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
    implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""
#: The end of such a header, which many files leave out.
_GNU_COPY = " You should have received a copy of the GNU {name} along with this {work}."
_GNU = {"GPL-2.0": ("program", "General Public License", "2"), "GPL-3.0": ("program", "General Public License", "3"),
        "LGPL-2.1": ("library", "Lesser General Public License", "2.1"),
        "LGPL-3.0": ("library", "Lesser General Public License", "3"),
        "AGPL-3.0": ("program", "Affero General Public License", "3")}
#: The usual headers of source files by licence.
HEADERS = [
    *[(licence, header.format(work=work, name=name, version=version))
      for licence, (work, name, version) in _GNU.items() for header in (_GNU_HEADER, _GNU_HEADER + _GNU_COPY)],
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
]

_WORD = re.compile(r"[^\W_]+")
#: What ends a sentence.
_STOP = re.compile(r"[.!?](?=\s|\Z)")


Pair = tuple[str, str]


def bigrams(text: str) -> list[Pair]:
    """The pairs of neighbouring words of a text: lower case, without punctuation."""
    # Words are lowered after they are found, so each has its place in the text as it stands.
    words = " ".join(_WORD.findall(text)).lower().split(" ")
    return list(zip(words, words[1:]))


@dataclass(frozen=True)
class Template:
    """A licence's notice or text, with bounds for what can be like it."""

    licence: str
    pairs: Counter[Pair]
    size: int
    fewest: int  # bigrams that a match shares
    most: int  # bigrams that a match has
    name: str = ""  # what a notice calls the licence
    words: frozenset[str] = frozenset()  # words of the name that a match must hold


@dataclass(frozen=True)
class Templates:
    """All templates, and for each telling bigram those that it can lead to."""

    least: float
    every: list[Template]
    telling: dict[Pair, list[int]]


def templates(least: float) -> Templates:
    """All notices and texts; ``least`` is the Dice coefficient to be reached.

    With a and b bigrams, of which at most min(a, b) are shared, the
    coefficient is at most 2 min(a, b) / (a + b).  A match thus shares so many
    of a template's b bigrams that it can't do without any of a few of them.
    Names and long words are the rarest in texts, so their bigrams are taken for that.
    """
    notices = {(name, frame.format(said), said): None for name, ways in NAMES.items() for way in ways
               for said in (way, re.sub("^(the|a) ", "", way)) for frame in FRAMES}
    notices |= {(name, frame.format(said), said): None for name, ways in SHORT_NAMES.items() for said in ways
                for frame in SHORT_FRAMES}
    notices |= {(name, f"SPDX-License-Identifier: {name}", name): None for name in NAMES}
    every, telling = [], defaultdict(list)
    for order, (name, text, said) in enumerate([*notices, *((n, t, "") for n, t in [*HEADERS, *TEXTS.items()])]):
        pairs = bigrams(text)
        words = frozenset(w.lower() for w in _WORD.findall(said)) - _COMMON
        fewest = ceil(len(pairs) * least / (2 - least) - 1e-9)
        every.append(Template(name, Counter(pairs), len(pairs), fewest, floor(len(pairs) * (2 - least) / least + 1e-9),
                              said, words))
        spared = len(pairs)
        for pair, n in sorted(every[-1].pairs.items(), key=lambda p: (words.isdisjoint(p[0]), -len("".join(p[0])), p[0])):
            if spared < fewest:
                break
            telling[pair].append(order)
            spared -= n
    return Templates(least, every, dict(telling))


def _likely(pairs: list[Pair], near: list[int], t: Template, least: float) -> Iterator[tuple[int, float, int, int]]:
    """For each bigram at which a match of ``t`` can begin the best one: how much
    more it shares than differs, its coefficient, its first and its last bigram.

    ``near`` are the places of telling bigrams; a match holds one of them.
    """
    shared: list[int] = []
    done = 0
    for at in near:
        low, done = max(done, at - t.most + 1), min(len(pairs), at + t.most)
        shared += [k for k in range(low, done) if pairs[k] in t.pairs]
    for x in range(len(shared) - t.fewest + 1):
        first = shared[x]
        if shared[x + t.fewest - 1] - first >= t.most:
            continue
        left, same, best = t.pairs.copy(), 0, None
        for y in range(x, len(shared)):
            last = shared[y]
            size = last - first + 1
            if size > t.most:
                break
            if left[pairs[last]]:
                left[pairs[last]] -= 1
                same += 1
                if 2 * same >= least * (size + t.size):
                    best = max(best or (0,), (3 * same - size - t.size, 2 * same / (size + t.size), first, last))
        if best:
            yield best


def _meant(text: str, pairs: list[Pair], t: Template, first: int, last: int) -> bool:
    """Whether a stretch like the notice ``t`` names its licence and doesn't deny it."""
    if not t.name:
        return True
    words = {w for pair in pairs[first:last + 1] for w in pair}
    before = {w for pair in pairs[max(0, first - 3):first] for w in pair}
    # Two words are a notice only with the name as it is written: "mit" is also a German word.
    return t.words <= words and _DENIALS.isdisjoint(words | before) and (t.size > 1 or t.name in text)


def scan(text: str, known: Templates) -> list[tuple[str, float, int, int]]:
    """Licence, coefficient, start and end of each notice in ``text``.

    Of overlapping stretches the one counts that shares most with a template,
    less what differs; a tie goes to the first stretch and template.
    """
    pairs = bigrams(text)
    near: dict[int, list[int]] = defaultdict(list)
    for k, pair in enumerate(pairs):
        if pair in known.telling:
            for order in known.telling[pair]:
                near[order].append(k)
    found = [(-more, first, order, last, score) for order, places in near.items()
             for more, score, first, last in _likely(pairs, places, known.every[order], known.least)
             if _meant(text, pairs, known.every[order], first, last)]
    if not found:
        return []
    places = [m.span() for m in _WORD.finditer(text)]
    taken = bytearray(len(places))
    kept = []
    for _, first, order, last, score in sorted(found):
        if not any(taken[first:last + 2]):
            taken[first:last + 2] = b"\1" * (last + 2 - first)
            end = places[last + 1][1]
            stop = _STOP.match(text, end)
            kept.append((known.every[order].licence, score, places[first][0], stop.end() if stop else end))
    return sorted(kept, key=lambda k: k[2])


def find_licenses(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The licence notices in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the distinct ``licenses`` in alphabetic order, and
    ``notices`` with each notice's licence, Dice coefficient and place in
    characters.  Null and empty texts have none.
    """
    kinds = "doc_id long, notices array<struct<license:string, score:double, start:int, end:int>>"
    notice = pa.struct([("license", pa.string()), ("score", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = templates(least)
        for batch in batches:
            rows = [[dict(zip(("license", "score", "start", "end"), f)) for f in scan(t.as_py() or "", known)]
                    for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(notice))], ["doc_id", "notices"])

    found = docs.select("doc_id", "text").mapInArrow(each, kinds)
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")


def licensed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Job: the licence notices of every document."""
    return find_licenses(table(spark, base, "documents"))
