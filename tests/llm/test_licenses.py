"""License notices: short forms, names and versions, and a comparison with every span of a text."""

from __future__ import annotations

import random

import pytest

from quotelake.llm import licenses

SCAN = licenses.LicenseScan(licenses.TEMPLATES)


def found(text: str | None) -> list[str]:
    return [x["license"] for x in SCAN.notices(text)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("MIT License", "MIT"),
        ("The MIT License (MIT)", "MIT"),
        ("# SPDX-License-Identifier: MIT", "MIT"),
        ("// SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3.0"),
        ("Released under the Apache License.", "Apache"),
        ("Released under the GPL License.", "GPL"),
        ("Released under the Zlib License.", "Zlib"),
        ("Licensed under CC BY 3.0.", "CC-BY-3.0"),
        ("Licensed under CC BY-NC-SA 2.0.", "CC-BY-NC-SA-2.0"),
        ("This work is licensed under the GNU General Public License, version 1.", "GPL-1.0"),
        ("under the GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
        ("BSD 2-Clause License", "BSD-2-Clause"),
    ],
)
def test_names_and_versions_are_never_mixed_up(text, expected):
    assert found(text) == [expected]


@pytest.mark.parametrize("text", [None, "", "Released under the Frobnicate License.", "A driving licence is needed.", "Licensed under CC BY 4.5.", "license " * 50])
def test_texts_without_a_known_notice(text):
    assert found(text) == []


def distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for at, x in enumerate(a, 1):
        last, row[0] = row[0], at
        for place, y in enumerate(b, 1):
            last, row[place] = row[place], min(row[place] + 1, row[place - 1] + 1, last + (x != y))
    return row[-1]


def test_edited_notices_match_a_search_of_every_span():
    """A notice is found exactly where some span is close enough to a template."""
    texts = {name: licenses.TEMPLATES[name][0] for name in ("MIT", "Apache-2.0", "GPL-2.0", "CC-BY-SA-4.0", "MPL-2.0")}
    scan = licenses.LicenseScan({name: [text] for name, text in texts.items()})
    rng = random.Random(4)
    seen = set()
    for _ in range(150):
        name, text = rng.choice(list(texts.items()))
        words = licenses.WORD.findall(text.lower())
        for _ in range(rng.randint(0, 3)):
            # The license's name, its version and the word that marks the notice stay.
            free = [at for at, word in enumerate(words) if word not in licenses.NAMES and not word[0].isdigit() and not licenses.CANDIDATE.search(word)]
            words[rng.choice(free)] = rng.choice(["odd", "other", "new"])
        near = set()
        for license_name, wording in texts.items():
            own = licenses.WORD.findall(wording.lower())
            names = {x for x in own if x in licenses.NAMES or x[0].isdigit()}
            for begin in range(len(words)):
                for end in range(begin + 1, len(words) + 1):
                    span = words[begin:end]
                    if names == {x for x in span if x in licenses.NAMES or x[0].isdigit()} and 5 * distance(own, span) <= len(own):
                        near.add(license_name)
        block = " ".join(["plain words before"] + words + ["and some after"])
        assert {x["license"] for x in scan.notices(block)} == near
        seen.add(len(near))
    assert seen == {0, 1}
