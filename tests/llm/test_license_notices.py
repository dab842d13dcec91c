"""Usual licence notices are found; the scan agrees with a comparison of every stretch."""

import random
from collections import Counter

import pytest

from countylens.llm.licenses import TEXTS, _meant, bigrams, scan, templates

KNOWN = templates(0.8)


@pytest.mark.parametrize("text, expected", [
    ("// SPDX-License-Identifier: MIT", ["MIT"]),
    ("# SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0"]),
    ("# SPDX-License-Identifier: Something-1.0", []),
    ("Licensed under GPLv3.", ["GPL-3.0"]),
    ("It is licensed under the Apache 2.0 license, like all of them.", ["Apache-2.0"]),
    ("The code is MIT licensed.", ["MIT"]),
    ("License: MIT", ["MIT"]),
    ("Eine license mit Fehlern", []),
    ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
    ("Released under the Eclipse Public License, version 2.0", ["EPL-2.0"]),
    ("This work is licensed under CC BY 3.0", ["CC-BY-3.0"]),
    ("This work is licensed under a Creative Commons Attribution 3.0 Unported License.", ["CC-BY-3.0"]),
    ("Intro. " + TEXTS["Unlicense"] + " More.", ["Unlicense"]),
    ("This file is not licensed under the MIT License", []),
    ("This work isn't licensed under the MIT License", []),
    ("This work is licensed under the laws of the city", []),
    ("", []),
])
def test_usual_notices(text, expected):
    assert [name for name, *_ in scan(text, KNOWN)] == expected


def test_notice_is_found_exactly_if_any_stretch_is_like_one():
    rng = random.Random(4)
    notices = ["This work is licensed under the MIT License", "Licensed under the Apache License, Version 2.0", "Licensed under GPLv3",
               "Distributed under the GNU Lesser General Public License, version 2.1", "License: ISC"]
    for _ in range(40):
        words = rng.choice(notices).split()
        for _ in range(rng.randrange(3)):  # odd words in between, or one left out
            at = rng.randrange(len(words))
            words[at:at + rng.randrange(2)] = rng.choice([["very"], []])
        text = " ".join(["one", "two", *words, "three"])
        pairs = bigrams(text)

        def alike(t, first, last):
            same = (Counter(pairs[first:last + 1]) & t.pairs).total()
            return 2 * same >= 0.8 * (last - first + 1 + t.size) and _meant(text, pairs, t, first, last)

        expected = any(alike(t, first, last) for t in KNOWN.every for first in range(len(pairs)) for last in range(first, len(pairs)))
        assert bool(scan(text, KNOWN)) == expected, text
