"""Finding license notices in documents by conditional compression.

Words that speak of rights mark the places where a notice may stand. The words
around each, without line breaks and comment marks, are candidate blocks. A
block that follows a template compresses far better when the compressor has read
the template first, so the templates are ranked by the bytes that each saves.
The first whose wording agrees wins: few words may differ, and never a word that
names a license or its version.
"""

from __future__ import annotations

import difflib
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.edit_distance import WordPattern
from quotelake.sources.tables import read_table

GNU = "under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"
GNU_ONLY = "under the terms of the GNU {}, version {}, as published by the Free Software Foundation"
GNU_SHORT = "This work is licensed under the GNU {}, version {}."
GNU_NAME = "GNU {} version {}"
CC = "This work is licensed under a Creative Commons {} {} International License."
CC_SHORT = "Licensed under CC {} {}."
SPDX = "SPDX-License-Identifier: {}"
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
CC_KINDS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu(name: str, short: str, version: str) -> list[str]:
    texts = [text.format(name, version) for text in (GNU_SHORT, GNU, GNU_ONLY, GNU_NAME)]
    return [*texts, f"licensed under the {short}v{version}", f"licensed under the GNU {short} version {version}", SPDX.format(f"{short}-{version}")]


#: Notices in common use, by SPDX identifier where there is one. A name without a version stands for notices that state none.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "MIT License",
        SPDX.format("MIT"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License 2.0",
        SPDX.format("Apache-2.0"),
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "Apache": ["Released under the Apache License.", "Apache License"],
    "GPL-1.0": _gnu("General Public License", "GPL", "1"),
    "GPL-2.0": _gnu("General Public License", "GPL", "2"),
    "GPL-3.0": _gnu("General Public License", "GPL", "3"),
    "GPL": ["Released under the GPL License.", "GNU General Public License", "licensed under the GPL"],
    "LGPL-2.1": _gnu("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "LGPL", "3"),
    "LGPL": ["GNU Lesser General Public License", "licensed under the LGPL"],
    "AGPL-3.0": _gnu("Affero General Public License", "AGPL", "3"),
    "BSD-2-Clause": ["BSD 2-Clause License", SPDX.format("BSD-2-Clause")],
    "BSD-3-Clause": [
        "Released under the BSD License.",
        "BSD 3-Clause License",
        SPDX.format("BSD-3-Clause"),
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "ISC": ["Released under the ISC License.", "ISC License", SPDX.format("ISC")],
    "Zlib": ["Released under the Zlib License.", "zlib License", SPDX.format("Zlib")],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License version 2.0",
        SPDX.format("MPL-2.0"),
    ],
    **{
        f"CC-{kind}-{version}": [CC_SHORT.format(kind, version), CC.format(name, version), SPDX.format(f"CC-{kind}-{version}")]
        for kind, name in CC_KINDS.items()
        for version in CC_VERSIONS
    },
    "CC0-1.0": ["This work is dedicated to the public domain under CC0 1.0.", SPDX.format("CC0-1.0")],
    "all-rights-reserved": ["All rights reserved."],
}
#: Words that name a license. Like numbers, they never differ between a notice and its template.
NAMES = set("mit apache gpl gplv lgpl lgplv agpl agplv general lesser library affero bsd isc zlib mozilla mpl cc creative public".split())
NAMES |= {word.lower() for kind, name in CC_KINDS.items() for word in (kind, f"CC-{kind}", name)} - {"by"}
#: Every notice holds one of these; they may be split by a line break and comment marks.
CANDIDATE = re.compile(r"licen[cs]|rights\W+reserved|permission|permitted|redistribut|public\W+domain", re.IGNORECASE)
#: Numbers with their decimal places, and words with their hyphens.
WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d]+(?:-[^\W\d]+)*")
#: Words that may differ from the template, in percent of its words.
DIFFER_PERCENT = 20
#: A template may win from so many bytes saved per 100 of its own.
LEAST_SAVED_PERCENT = 8
#: Bytes that a template must save on another, at the same words, for each further word that differs.
EDIT_BYTES = 8
LEVEL = 3
NOTICE = "array<struct<line:int, license:string, saved_percent:double, edits:int, differences:array<string>>>"


def _words(text: str) -> tuple[list[str], list[int], list[int]]:
    """The text's words in lower case, versions without final ``.0``, where each begins, and the numbers of those that may belong to a notice."""
    found = [(re.sub(r"(?<=\d)(\.0)+$", "", x.group().lower()), x.start()) for x in WORD.finditer(text)]
    starts = [start for _, start in found]
    return [word for word, _ in found], starts, sorted({bisect_right(starts, x.start()) - 1 for x in CANDIDATE.finditer(text)})


def _compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    """Without fields that add the same bytes to every result."""
    learned = dictionary and zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=learned, write_content_size=False, write_checksum=False, write_dict_id=False)


class Template:
    """One wording of a notice, to be found in the words of a document."""

    def __init__(self, name: str, text: str) -> None:
        self.license = name
        self.words, _, self.marks = _words(text)
        self._forward, self._backward = WordPattern(self.words), WordPattern(self.words[::-1])
        self.most_edits = len(self.words) * DIFFER_PERCENT // 100
        self._names = {word for word in self.words if word in NAMES or word[0].isdigit()}
        data = " ".join(self.words).encode()
        self.least_saved = len(data) * LEAST_SAVED_PERCENT / 100
        self.compressor = _compressor(data)

    def confirm(self, block: list[str]) -> tuple[int, int, int, list[str]] | None:
        """First word, end, edits and differences of the closest copy in the block, if its wording agrees."""
        if not self._names.issubset(block):
            return None
        edits, end = self._forward.best_match(block)
        if edits > self.most_edits:
            return None
        # No copy as good ends earlier, so the best one read backwards ends here too.
        begin = end - self._backward.best_match(block[:end][::-1])[1]
        changes = [x for x in difflib.ndiff(self.words, block[begin:end]) if x[0] in "-+"] if edits else []
        named = any(x[2:] in NAMES or x[2].isdigit() for x in changes)
        return None if named else (begin, end, edits, changes)


class LicenseScan:
    """Compares the places where notices may stand with all templates."""

    def __init__(self, templates: dict[str, list[str]]) -> None:
        self._plain = _compressor()
        #: Templates by the words that their block takes before a marked word and from it on.
        self._templates: dict[tuple[int, int], list[Template]] = defaultdict(list)
        for template in [Template(name, text) for name, texts in templates.items() for text in texts]:
            for own in template.marks:
                self._templates[own + template.most_edits, len(template.words) - own + template.most_edits].append(template)

    def _saved(self, template: Template, words: list[str]) -> tuple[int, float]:
        """Bytes that the template saves on these words, and their percentage."""
        data = " ".join(words).encode("utf-8", "surrogatepass")
        alone = len(self._plain.compress(data))
        saved = alone - len(template.compressor.compress(data))
        return saved, 100 * saved / alone

    def _ranked(self, words: list[str], mark: int) -> list[tuple[int, Template, int, list[str]]]:
        """Bytes saved, template, first word and words of each block around a marked word that a template helps to compress; the most bytes first."""
        ranked = []
        for (before, after), templates in self._templates.items():
            low = max(0, mark - before)
            block = words[low : mark + after]
            data = " ".join(block).encode("utf-8", "surrogatepass")
            alone = len(self._plain.compress(data))
            saved = [(alone - len(template.compressor.compress(data)), template, low, block) for template in templates]
            ranked += [x for x in saved if x[0] >= x[1].least_saved]
        return sorted(ranked, key=lambda x: -x[0])

    def notices(self, text: str | None) -> list[dict]:
        """All notices in the text's order; where several templates fit the same words, the one that saves most."""
        if not text or not CANDIDATE.search(text):
            return []
        words, starts, marks = _words(text)
        found = []
        for mark in marks:
            for _, template, low, block in self._ranked(words, mark):
                match = template.confirm(block)
                if match is not None:
                    begin, end, edits, changes = match
                    saved, percent = self._saved(template, block[begin:end])
                    notice = {"license": template.license, "saved_percent": percent, "edits": edits, "differences": changes}
                    found.append((edits * EDIT_BYTES - saved, edits, low + begin, low + end, notice))
        taken: set[int] = set()
        chosen = []
        for _, _, begin, end, notice in sorted(found, key=lambda x: x[:3]):
            if taken.isdisjoint(range(begin, end)):
                taken.update(range(begin, end))
                chosen.append((starts[begin], notice))
        notices, line, at = [], 0, 0
        for start, notice in sorted(chosen, key=lambda x: x[0]):
            line, at = line + text.count("\n", at, start), start
            notices.append({"line": line} | notice)
        return notices


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text: Column | None = None, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """Every license notice in every document.

    Returns one row per notice: ``id_col``, ``line`` (from 0, where the notice
    begins), ``license``, ``saved_percent`` (of the notice's compressed size,
    thanks to the template), ``edits`` and ``differences`` (words missing,
    ``- word``, or added, ``+ word``). Notices don't overlap. Words that name a
    license or version never differ, so unknown licenses are not reported. Of an
    SPDX expression the first license counts. Null and empty texts have none,
    and repeated documents are reported each.
    """

    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        licenses = LicenseScan(templates)
        for batch in texts:
            yield batch.map(licenses.notices)

    scan.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    found = F.pandas_udf(scan, NOTICE)(F.col("text") if text is None else text)
    return docs.select(id_col, F.inline(found))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices of all ``documents``."""
    return find_licenses(read_table(spark, folder, "documents"))
