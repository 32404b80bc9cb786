"""License notices in texts, found by patience alignment with templates.

Words that occur once in the text and once in the template are anchors.  The
longest run of anchors in the same order in both stays, and the gaps between
them are aligned the same way, where words that repeat elsewhere may be
unique again.  A notice is reported with its coverage: the share of the
template's words aligned in one stretch of the text.  The words that tell a
license from its other versions and variants must all be there, in a row.

To have that coverage a notice needs at least one of the template's few
longest words, so only the stretches around those are aligned, however long
the text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is "
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
)
_ENDORSE = (
    "Neither the name of the copyright holder nor the names of its contributors [may be used to endorse or promote products] "
    "derived from this software without specific prior written permission"
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
_FREE = "This program is free software: you can redistribute it and/or modify it under the terms of the "

#: GNU licenses: name, version, and the date in the title of the full text.
_GNU = {
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivs",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivs",
}


def _gnu_notices() -> list[tuple[str, str]]:
    out = []
    for license_id, (name, version, date) in _GNU.items():
        title = f"GNU {name} Public License"
        published = "as published by the Free Software Foundation"
        out += [
            (license_id, f"This work is licensed under the [{title}, version {version}]"),
            (license_id, f"[{title} Version {version}], {date}"),
            (license_id, f"{_FREE}[{title}] {published}, either [version {version} of the License]"),
            (license_id, f"{_FREE}[{title}] {published}, either [version {version} of the License], or (at your option) any later version"),
            (license_id, f"{_FREE}[{title} version {version}] {published}"),
        ]
    return out


def _creative_commons_notices() -> list[tuple[str, str]]:
    out = []
    for code, name in _CREATIVE_COMMONS.items():
        for version, scope in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            names = {name, name.replace("NoDerivs", "NoDerivatives")} if version == "4.0" else {name}
            out.append((f"CC-{code}-{version}", f"Licensed under [CC {code} {version}]"))
            for own in sorted(names):
                wording = f"This work is licensed under a [Creative Commons {own} {version}] {scope} License"
                out.append((f"CC-{code}-{version}", wording))
    return out


#: Notices by SPDX identifier; several wordings may stand for one license.  Words in square brackets must all be
#: found, in a row.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    ("Apache-2.0", "[Apache License Version 2.0], January 2004"),
    ("Apache-1.1", "Licensed under the [Apache License, Version 1.1]"),
    *_gnu_notices(),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]"),
    ("MPL-1.1", "The contents of this file are subject to the [Mozilla Public License Version 1.1]"),
    ("EPL-1.0", "made available under the terms of the [Eclipse Public License v1.0]"),
    ("EPL-2.0", "made available under the terms of the [Eclipse Public License 2.0]"),
    ("EPL-2.0", "made available under the terms of the [Eclipse Public License v2.0]"),
    ("BSL-1.0", "Distributed under the [Boost Software License, Version 1.0]"),
    ("MIT", "Released under the [MIT License]"),
    ("MIT", "Licensed under the [MIT License]"),
    ("MIT", f"{_GRANT}furnished to do so, [subject to the following conditions]"),
    ("MIT-0", f"{_GRANT}[furnished to do so. The Software is provided]"),
    ("BSD-2-Clause", f"{_BSD}with [the distribution. This software is provided]"),
    ("BSD-3-Clause", f"{_BSD}with the distribution. 3. {_ENDORSE}"),
    (
        "BSD-4-Clause",
        f"{_BSD}with the distribution. 3. [All advertising materials] mentioning features or use of this software must "
        f"display the following acknowledgement: This product includes software developed by the copyright holder. 4. {_ENDORSE}",
    ),
    ("BSD-2-Clause", "Licensed under the [BSD 2-Clause] License"),
    ("BSD-3-Clause", "Licensed under the [BSD 3-Clause] License"),
    (
        "ISC",
        f"{_ISC}hereby granted, [provided that the above copyright notice] and this permission notice appear in all copies",
    ),
    ("0BSD", f"{_ISC}[hereby granted. The software is provided]"),
    ("Unlicense", "This is [free and unencumbered software] released into the public domain"),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
        "for any purpose, including commercial applications, and to alter it and redistribute it freely, [subject to the "
        "following restrictions]",
    ),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work"),
    *_creative_commons_notices(),
]
#: Share of a template's words that a notice must have.
LEAST_COVERAGE = 0.85
#: Words beyond a template's length that a notice may take up to either side.
_SLACK = 8

_WORD = re.compile(r"\w+(?:[.-]\w+)*")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of ``pairs``, ordered by their first values, whose second values grow."""
    tops: list[int] = []
    at: list[int] = []
    back: list[int] = []
    for k, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        back.append(at[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [b]
        at[pile : pile + 1] = [k]
    out, k = [], at[-1] if at else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Aligned positions (in ``text``, in ``template``), ascending in both."""
    out, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        # Equal words beside the edges of a gap belong to the notice too.
        while a < a_end and b < b_end and text[a] == template[b]:
            out.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            out.append((a_end, b_end))
        if a >= a_end or b >= b_end:
            continue
        wanted = Counter(template[b:b_end])
        place: dict[str, int] = {}
        seen: Counter[str] = Counter()
        for k in range(a, a_end):
            if text[k] in wanted:
                place[text[k]] = k
                seen[text[k]] += 1
        once = sorted((place[w], b + k) for k, w in enumerate(template[b:b_end]) if wanted[w] == 1 == seen[w])
        anchors = _longest_increasing(once)
        if not anchors:
            continue
        out += anchors
        for (x, y), (x_end, y_end) in zip([(a - 1, b - 1), *anchors], [*anchors, (a_end, b_end)]):
            gaps.append((x + 1, x_end, y + 1, y_end))
    return sorted(out)


class Template:
    """A license's wording and the words of which every notice has at least one."""

    def __init__(self, license_id: str, wording: str, least_coverage: float) -> None:
        self.license, self.words, self.least = license_id, words_of(wording), least_coverage
        #: First and last position of each run of words that must all be found.
        self.runs = []
        for marked in re.finditer(r"\[([^]]*)\]", wording):
            first = len(words_of(wording[: marked.start()]))
            self.runs.append((first, first + len(words_of(marked[1])) - 1))
        self.needed = {word for first, last in self.runs for word in self.words[first : last + 1]}
        spare = len(self.words) - ceil(least_coverage * len(self.words))
        longest = sorted(range(len(self.words)), key=lambda k: (-len(self.words[k]), k))
        self.keys = {k: self.words[k] for k in longest[: spare + 1]}

    def may_be_in(self, lowered: str) -> bool:
        return all(word in lowered for word in self.needed) and any(key in lowered for key in self.keys.values())

    def _told_apart(self, pairs: list[tuple[int, int]]) -> bool:
        """Whether every run that must be found is aligned with words in a row."""
        place = {b: a for a, b in pairs}
        return all(
            place.get(k, -1) == place.get(first, -2) + k - first for first, last in self.runs for k in range(first, last + 1)
        )

    def notices(self, words: list[str], places: dict[str, list[int]]) -> list[tuple[float, int, str, int, int]]:
        """Coverage, matched words, license, first and last position of every notice in a text."""
        found, size = [], len(self.words)
        for k, key in self.keys.items():
            for at in places.get(key, ()):
                if any(first <= at <= last for *_, first, last in found):
                    continue
                for slack in (0, _SLACK):  # the bare place first, lest a second notice nearby makes words ambiguous
                    begin = max(0, at - k - slack)
                    pairs = align(words[begin : at - k + size + slack], self.words)
                    if len(pairs) >= self.least * size and self._told_apart(pairs):
                        first, last = begin + pairs[0][0], begin + pairs[-1][0]
                        found.append((len(pairs) / size, len(pairs), self.license, first, last))
                        break
        return found


def find_notices(text: str | None, templates: list[Template]) -> list[tuple[str, float, int, int]]:
    """License, coverage, start and end (in characters) of each notice in a text, in text order.

    Where notices overlap, the one with the best coverage stands, then the
    longest, then the first by name.
    """
    lowered = (text or "").lower()
    likely = [t for t in templates if t.may_be_in(lowered)]
    if not likely:
        return []
    spans = [m.span() for m in _WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    keys = {key for t in likely for key in t.keys.values()}
    places: dict[str, list[int]] = {}
    for k, word in enumerate(words):
        if word in keys:
            places.setdefault(word, []).append(k)
    found = sorted((n for t in likely for n in t.notices(words, places)), key=lambda n: (-n[0], -n[1], n[2], n[3]))
    kept: list[tuple[float, int, str, int, int]] = []
    for notice in found:
        if all(notice[4] < other[3] or other[4] < notice[3] for other in kept):
            kept.append(notice)
    return [(n[2], n[0], spans[n[3]][0], spans[n[4]][1]) for n in sorted(kept, key=lambda n: n[3])]


def scan_licenses(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    least_coverage: float = LEAST_COVERAGE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every license notice in whole texts.

    Returns ``id_col``, ``license``, ``coverage`` (0 to 1), ``start`` and
    ``end`` (character positions) and ``notice``, the passage itself.  Texts
    without notice, null ones included, have no row; a text with several has
    one row for each.  Repeated rows are scanned each on its own.
    """
    ready = [Template(name, wording, least_coverage) for name, wording in templates]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py()
                rows += [(doc, *notice, text[notice[2] : notice[3]]) for notice in find_notices(text, ready)]
            types = [batch.schema.field(0).type, pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()]
            columns = zip(*rows) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["id", "license", "coverage", "start", "end", "notice"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(run, f"id {kind}, license string, coverage double, start bigint, end bigint, notice string")
        .withColumnRenamed("id", id_col)
    )
