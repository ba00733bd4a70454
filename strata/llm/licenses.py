"""Finds license notices in texts, also reworded or reflowed ones.

Runs of three words of every known notice are hashed and thinned by winnowing;
the fingerprints form an inverted index. A text's hits in that index name a
notice and roughly where it begins. Only there are the notice's words aligned
with the text's, within a narrow band of shifts, which gives the share of the
notice that is present and the exact span. Short notices of related licenses
differ in a word or a version number; these must agree exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from strata.llm.license_texts import TEXTS
from strata.llm.text import shingle_codes, texts, word_codes


def _gnu_headers(name: str, kind: str, versions: tuple[str, ...]) -> dict[str, str]:
    """The header of source files under a GNU license: its first sentence as
    ``name``-header, and all of it for each version."""
    first = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
        "as published by the Free Software Foundation"
    )
    rest = (
        "of the License, or (at your option) any later version. This program is distributed in the hope that it will be "
        "useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
        f"PURPOSE. See the GNU {kind} for more details. You should have received a copy of the GNU {kind} along with this program"
    )
    return {f"{name}-header": first} | {f"{name}-{v}-header": f"{first}, either version {v} {rest}" for v in versions}


#: Notices as projects and publishers word them, by SPDX-like name.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
    "compliance with the License. You may obtain a copy of the License at",
    "BSD-redistribution": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met:",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "EPL-1.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
    "v1.0 which accompanies this distribution, and is available at",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
    "2.0 which is available at",
    "MIT": "Released under the MIT License.",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files, to deal in the Software without restriction",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    **_gnu_headers("GPL", "General Public License", ("2", "3")),
    **_gnu_headers("LGPL", "Lesser General Public License", ("2.1", "3")),
    **_gnu_headers("AGPL", "Affero General Public License", ("3",)),
    **TEXTS,
}

GRAM, WINDOW = 3, 3
#: Punctuation separates words here, so quotes and commas do not matter.
_PLAIN = bytes(32 if chr(b) in "!\"#$%&'()*+,-/:;<=>?@[\\]^_`{|}~." else b for b in range(256)).lower()


#: Words that tell related licenses apart: their kind, conditions and version.
TELLING = "lesser affero nc nd sa noncommercial noderivatives noderivs sharealike 1 2 3 4 v1 v2 v3 v4"
#: Longer notices are told apart by their text; theirs also holds other numbers.
SHORT = 150
_TELLING_CODES = word_codes(TELLING.encode())[0]


def telling_words(words: np.ndarray) -> list[int]:
    return np.sort(words[np.isin(words, _TELLING_CODES)]).tolist()


def winnowed(grams: np.ndarray) -> np.ndarray:
    """Positions of the smallest code in each run of ``WINDOW`` codes."""
    if len(grams) <= WINDOW:
        return np.array([int(grams.argmin())] if len(grams) else [], dtype=np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def in_common(bag: tuple[np.ndarray, np.ndarray], words: np.ndarray) -> int:
    """How many words a bag (codes and counts) shares with others, in any order."""
    codes, counts = bag
    at = np.minimum(np.searchsorted(codes, words), len(codes) - 1)
    return int(np.minimum(np.bincount(at[codes[at] == words], minlength=len(codes)), counts).sum())


class NoticeIndex:
    """Inverted index from fingerprints to notices and their word positions."""

    def __init__(self, notices: Mapping[str, str]):
        self.names = sorted(notices)
        self.words = [word_codes(notices[name].encode().translate(_PLAIN))[0] for name in self.names]
        self.bags = [np.unique(words, return_counts=True) for words in self.words]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for number, words in enumerate(self.words):
            grams = shingle_codes(words, GRAM)
            for at in winnowed(grams):
                self.places.setdefault(int(grams[at]), []).append((number, int(at)))
        self.codes = np.array(sorted(self.places), dtype=np.uint64)

    def scan(self, data: bytes, min_coverage: float) -> list[tuple[str, int, int, float]]:
        """Notices in a text: name, start and end in bytes, coverage. Of
        overlapping ones the one that covers more words of the text stays."""
        words, starts, lengths = word_codes(data.translate(_PLAIN))
        grams = shingle_codes(words, GRAM)
        if not len(grams) or not len(self.codes):
            return []
        near = np.minimum(np.searchsorted(self.codes, grams), len(self.codes) - 1)
        tries: dict[int, list[int]] = {}
        for at in np.flatnonzero(self.codes[near] == grams):
            for number, place in self.places[int(grams[at])]:
                if len(words) >= min_coverage * len(self.words[number]):
                    tries.setdefault(number, []).append(int(at) - place)
        found = []
        for number, places in tries.items():
            notice = self.words[number]
            need = min_coverage * len(notice)
            band = max(2, len(notice) // 8)
            shifts = np.sort(places)
            hits = np.searchsorted(shifts, shifts + band // 2, "right") - np.searchsorted(shifts, shifts - band // 2)
            free = np.ones(len(words), dtype=bool)
            while hits.any():  # where most hits agree comes first
                shift = int(shifts[hits.argmax()])
                hits[np.abs(shifts - shift) <= band // 2] = 0
                around = slice(max(0, shift - band), max(0, shift + len(notice) + band))
                if in_common(self.bags[number], words[around][free[around]]) < need:
                    continue  # too few of its words are there, in any order
                matched, first, end = aligned(notice, words, shift, band)
                told = len(notice) > SHORT or telling_words(notice) == telling_words(words[first : end + 1])
                if matched >= need and told:
                    free[first : end + 1] = False
                    found.append((matched, self.names[number], int(starts[first]), int(starts[end] + lengths[end]), matched / len(notice)))
        kept: list[tuple[str, int, int, float]] = []
        for _, name, start, end, coverage in sorted(found, key=lambda f: (-f[0], -f[4], f[2], f[1])):
            if all(end <= s or start >= e for _, s, e, _ in kept):
                kept.append((name, start, end, coverage))
        return sorted(kept, key=lambda f: f[1])


def aligned(notice: np.ndarray, words: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Longest common subsequence of a notice and the text near ``shift``,
    where word i meets words i + shift - band to i + shift + band. Gives its
    length and the first and last text word in it."""
    width = 2 * band + 1
    best = np.zeros((len(notice) + 1, width + 1), dtype=np.int32)
    equal = np.zeros((len(notice), width), dtype=bool)
    for i, code in enumerate(notice):
        at = np.arange(i + shift - band, i + shift + band + 1)
        inside = (at >= 0) & (at < len(words))
        equal[i, inside] = words[at[inside]] == code
        # The diagonal neighbour has the same column, the one above the next column.
        best[i + 1, :width] = np.maximum.accumulate(np.maximum(best[i, :width] + equal[i], best[i, 1:]))
    i, k, first, last = len(notice), width - 1, -1, -1
    while i > 0 and k >= 0 and best[i, k]:
        if k and best[i, k] == best[i, k - 1]:
            k -= 1
        elif equal[i - 1, k] and best[i, k] == best[i - 1, k] + 1:
            first = i - 1 + shift - band + k
            last = first if last < 0 else last
            i -= 1
        else:
            i, k = i - 1, k + 1
    return int(best[-1, width - 1]), first, last


def license_notices(text: Column, notices: Mapping[str, str] = NOTICES, min_coverage: float = 0.8) -> Column:
    """Array of the notices in each text: ``license``, ``start`` and ``end``
    (code points, end exclusive) and ``coverage``. ``notices`` is a small table
    that is sent to every task. Null and empty texts have none."""
    index = NoticeIndex(notices)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())]))
        for batch in batches:
            rows = []
            for data in texts(batch):
                rows.append(
                    [
                        {"license": name, "start": len(data[:start].decode("utf-8", "replace")), "end": len(data[:end].decode("utf-8", "replace")), "coverage": coverage}
                        for name, start, end, coverage in index.scan(data, min_coverage)
                    ]
                )
            yield pa.array(rows, type=kind)

    return arrow_udf(run, "array<struct<license string, start long, end long, coverage double>>")(text)


def licensed_share(text: Column, found: Column) -> Column:
    """Share of a text's code points that lie in license notices."""
    covered = F.aggregate(found, F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return F.when(F.length(text) > 0, covered / F.length(text)).otherwise(0.0)
