"""License scans: shared word sequences pick candidates, alignment with the whole template confirms them."""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from importlib.resources import files
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.decontaminate import plain_words, word_bounds

#: Short notices by which a text says that it is under a license.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "BSD-notice": ("Redistribution and use in source and binary forms, with or without modification, are permitted "
                   "provided that the following conditions are met"),
    "MIT-grant": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "All-rights-reserved": "All rights reserved.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-ND-4.0": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "CC-BY-NC-4.0-notice": ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                            "International License."),
    "CC-BY-NC-SA-4.0": ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                        "International License."),
    "CC-BY-NC-ND-4.0": ("This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
                        "International License."),
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "BSD": "Released under the BSD License.",
    "BSD-style": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "EPL-2.0": ("This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0"),
    "Apache-2.0-notice": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
} | {
    f"{name}-{version}-notice": (
        f"you can redistribute it and/or modify it under the terms of the GNU {title} as published by the Free Software "
        f"Foundation; either version {version.removesuffix('.0')} of the License, or (at your option) any later version.")
    for name, version, title in (
        ("GPL", "2.0", "General Public License"), ("GPL", "3.0", "General Public License"),
        ("LGPL", "2.0", "Library General Public License"), ("LGPL", "2.1", "Lesser General Public License"),
        ("LGPL", "3.0", "Lesser General Public License"), ("AGPL", "3.0", "Affero General Public License"))
}
#: Words that tell one license from another. A notice only matches if the text has the same ones in the same order.
NAMING = frozenset(("apache gnu lesser library affero mit bsd isc zlib cc nc nd sa creative commons sharealike noderivatives "
                    "noncommercial mozilla boost eclipse educational 0 1 2 3 4 5 6 7 8 9").split())
#: Longer templates are full texts, which also name other licenses, years and sections.
NOTICE_WORDS = 100
#: Templates of more words are found by ``LONG_GRAM`` words in a row and aligned as a whole.
LONG_WORDS = 45
LONG_GRAM = 4
GRAM_WORDS = 2
WINDOW = 3
BAND = 4
COVERAGE = 0.8
MATCHES = "array<struct<license: string, coverage: double, start: long, end: long>>"


@dataclass(frozen=True)
class Index:
    """Leads from a hash of ``size`` words in a row to the templates and positions that have it."""

    size: int
    places: dict[int, tuple[tuple[str, int], ...]]
    keys: np.ndarray

    def hits(self, words: np.ndarray) -> Iterator[tuple[int, str, int]]:
        """Positions in a text, each with a template and the position there."""
        hashes = gram_hashes(words, self.size)
        if len(self.keys) and len(hashes):
            near = self.keys[np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)]
            for at in np.flatnonzero((near == hashes) & (hashes > 0)):
                for name, place in self.places[int(hashes[at])]:
                    yield int(at), name, place


@dataclass(frozen=True)
class Templates:
    words: dict[str, tuple[int, ...]]
    numbers: dict[bytes, int]
    naming: frozenset[int]
    short: Index
    long: Index


def known_licenses() -> dict[str, str]:
    """The notices of ``TEMPLATES`` and, named ``<license>-text``, the full texts of common licenses."""
    texts = sorted((x for x in files(__package__).joinpath("license_texts").iterdir() if x.name.endswith(".txt")),
                   key=lambda x: x.name)
    return TEMPLATES | {f"{x.name.removesuffix('.txt')}-text": x.read_text("utf-8") for x in texts}


def build_index(templates: Mapping[str, str]) -> Templates:
    """Number the templates' words and list the word sequences that lead to them: winnowed ones
    of short templates, and of long ones all that stand in them only once."""
    numbers = {w.encode(): i for i, w in enumerate(sorted(NAMING), 1)}
    naming = frozenset(numbers.values())
    words = {name: tuple(numbers.setdefault(w, len(numbers) + 1) for w in plain_words(text))
             for name, text in templates.items()}
    short, long = defaultdict(list), defaultdict(list)
    for name, own in words.items():
        if len(own) <= LONG_WORDS:
            for value, at in winnow(gram_hashes(np.array(own, np.int64)), WINDOW):
                short[value].append((name, at))
        else:
            values, first, count = np.unique(gram_hashes(np.array(own, np.int64), LONG_GRAM), return_index=True,
                                             return_counts=True)
            for value, at in zip(values[count == 1].tolist(), first[count == 1].tolist()):
                long[value].append((name, at))
    return Templates(words, numbers, naming, *(
        Index(size, {k: tuple(v) for k, v in places.items()}, np.array(sorted(places), np.int64))
        for size, places in ((GRAM_WORDS, short), (LONG_GRAM, long))))


def gram_hashes(words: np.ndarray, gram: int = GRAM_WORDS) -> np.ndarray:
    """A hash for every ``gram`` consecutive word numbers; 0 where one is unknown."""
    size = max(len(words) - gram + 1, 0)
    known = np.ones(size, bool)
    code = np.zeros(size, np.int64)
    for k in range(gram):
        part = words[k:k + size]
        known &= part > 0
        code = (code * 1_000_003 + part) % 2_147_483_647
    return np.where(known, code, 0)


def winnow(hashes: np.ndarray, window: int) -> list[tuple[int, int]]:
    """The least mixed hash of each window, the rightmost of equals, with its position."""
    mixed = [crc32(int(h).to_bytes(8, "little")) for h in hashes]
    kept = {}
    for i in range(max(len(mixed) - window + 1, min(len(mixed), 1))):
        at = min(range(i, min(i + window, len(mixed))), key=lambda j: (mixed[j], -j))
        kept[at] = int(hashes[at])
    return [(value, at) for at, value in kept.items()]


def align(template: tuple[int, ...], words: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Longest common subsequence of a template and the text ``shift`` words on, with gaps that
    stay within ``band``: matched words, and the first and last (exclusive) matched text word. Of equals, the one
    nearest to ``shift`` counts, so that each of several notices in a row is found."""
    none = (0, -1, -1)
    before: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(template):
        now: dict[int, tuple[int, int, int]] = {}
        for j in range(max(i + shift - band, 0), min(i + shift + band + 1, len(words))):
            best = max(before.get(j, none), now.get(j - 1, none), key=lambda x: x[0])
            if words[j] == word:
                count, first, _ = before.get(j - 1, none)
                if count + 1 >= best[0]:
                    best = (count + 1, j if first < 0 else first, j + 1)
            now[j] = best
        before = now
    return max(before.values(), key=lambda x: (x[0], -abs(x[2] - shift - len(template))), default=none)


def common_words(template: Sequence[int], words: Sequence[int]) -> np.ndarray:
    """Length of the longest common subsequence of a template and the first 1, 2, ... words of a
    text. Each bit of a number stands for a template word (Hyyro's bit-parallel algorithm)."""
    places: dict[int, int] = {}
    for i, word in enumerate(template):
        places[word] = places.get(word, 0) | 1 << i
    every = free = (1 << len(template)) - 1
    counts = np.empty(len(words), np.int64)
    for j, word in enumerate(words):
        if hit := free & places.get(word, 0):
            free = (free + hit | free - hit) & every
        counts[j] = len(template) - free.bit_count()
    return counts


def align_long(template: tuple[int, ...], words: list[int], least: float) -> tuple[int, int, int]:
    """Matched words, and the first and last (exclusive) text word, of the stretch that has the
    most matched words beyond half its length. None are matched if there are fewer than ``least``."""
    counts = common_words(template, words)
    if counts[-1] < least:
        return 0, -1, -1
    last = int((2 * counts - np.arange(1, len(words) + 1)).argmax()) + 1
    counts = common_words(template[::-1], words[:last][::-1])
    size = int((2 * counts - np.arange(1, last + 1)).argmax()) + 1
    return int(counts[size - 1]), last - size, last


def _may_match(template: tuple[int, ...], words: list[int], least: float) -> bool:
    """Whether enough of the template's words occur at all, in any order."""
    own = set(words)
    return sum(w in own for w in template) >= least


def _names_same(template: tuple[int, ...], words: np.ndarray, naming: frozenset[int]) -> bool:
    """Whether a matched stretch of text names the same license as the template, if that is a notice that names one."""
    named = [w for w in template if w in naming] if len(template) <= NOTICE_WORDS else []
    return not named or named == [w for w in words.tolist() if w in naming]


def scan_text(text: str | None, templates: Templates, coverage: float) -> list[dict]:
    """All licenses found in one text, in text order."""
    own = plain_words(text)
    words = np.fromiter(map(templates.numbers.get, own, (0,) * len(own)), np.int64, len(own))
    found: dict[tuple[str, int, int], float] = {}
    tried = set()
    for index in (templates.short, templates.long):
        for at, name, place in index.hits(words):
            template = templates.words[name]
            shift = at - place
            long = index is templates.long
            least = coverage * len(template)
            slack = 2 * BAND if len(template) > BAND else 0  # a few common words must stand together
            if long:
                slack += len(template) - int(least)
            key = name, shift // max(slack if long else slack // 2, 1)
            if key in tried:
                continue
            tried.add(key)
            begin = max(shift - slack, 0)
            part = words[begin:shift + len(template) + slack].tolist()
            if not _may_match(template, part, least):
                continue
            if long:
                count, first, last = align_long(template, part, least)
                first, last = first + begin, last + begin
            else:
                count, first, last = align(template, words, shift, slack)
            if count >= least and _names_same(template, words[first:last], templates.naming):
                found[name, first, last] = max(found.get((name, first, last), 0.0), count / len(template))
    begin, stop = word_bounds(text) if found else ((), ())
    return [{"license": name, "coverage": share, "start": int(begin[first]), "end": int(stop[last - 1])}
            for (name, first, last), share in _nearest(_apart(found), templates)]


def _apart(found: dict[tuple[str, int, int], float]) -> list:
    """Of matches of one template that overlap, the best one; the shortest of equals."""
    kept: list = []
    spans: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for key, share in sorted(found.items(), key=lambda x: (-x[1], x[0][2] - x[0][1], x[0])):
        name, first, last = key
        at = bisect(spans[name], (first, last))
        if all(last <= start or stop <= first for start, stop in spans[name][max(at - 1, 0):at + 1]):
            spans[name].insert(at, (first, last))
            kept.append((key, share))
    return sorted(kept, key=lambda x: (x[0][1], x[0][0]))


def _nearest(found: list, templates: Templates) -> list:
    """Of templates that match the same words, such as two versions of a license, the one with the
    fewest missing and additional words. Matches are of the same words if they share over half of the longer one."""
    def differing(match: tuple) -> tuple:
        (name, first, last), share = match
        size = len(templates.words[name])
        return size + last - first - 2 * round(share * size), first - last, name

    kept: list = []
    near: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)  # by magnitude of length and place
    for match in sorted(found, key=differing):
        _, first, last = match[0]
        size = (last - first).bit_length()
        others = (x for other in (size - 1, size, size + 1)  # matches of the same words are at most twice as long
                  for place in range(first - (1 << size) >> other, (first + (1 << size) >> other) + 1)
                  for x in near.get((other, place), ()))
        if all(2 * (min(last, stop) - max(first, start)) <= max(last - first, stop - start) for start, stop in others):
            near[size, first >> size].append((first, last))
            kept.append(match)
    return sorted(kept, key=lambda x: (x[0][1], x[0][0]))


def scan_licenses(docs: DataFrame, text: str = "text", licenses: str = "licenses",
                  templates: Mapping[str, str] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """Add the column ``licenses``: which license notices and full license texts stand in each whole text.

    Each match has the template's name, the share of its words found in order (``coverage`` at
    Case, punctuation and a few inserted, changed
    or missing words don't matter, except for the words by which a notice names its license and version. in the text. Case, punctuation and a few inserted, changed
    or missing words don't matter. A template may match several times, overlapping matches of
    one template count once, and a notice inside a full text matches beside it. Of templates that
    match the same words, the nearest counts. NULL and empty texts have an empty array. An input
    column named like ``licenses`` is replaced. Documents are never shuffled; the index is as large
    as the templates, by default those of ``known_licenses``.
    """
    index = build_index(known_licenses() if templates is None else templates)

    @F.pandas_udf(MATCHES)
    def scanned(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([scan_text(t, index, coverage) for t in batch], dtype=object)

    once = scanned.asNondeterministic()  # else texts are scanned again where only those with a match are read
    return docs.withColumn(licenses, once(F.col(text)))
