"""Find license notices in texts by patience alignment with their templates.

Words that occur once in both the text and the template are anchors.  The
longest run of anchors in the same order in both fixes the alignment, and the
gaps between them are aligned the same way.  The share of the template's
words that find a partner says how much of the notice is there.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelrank.llm.frames import map_text
from reelrank.llm.words import PUNCTUATION, SMALL_LETTERS, split, text_bytes

LEAST_COVERAGE = 0.8

# Notices as their licenses ask for them, or as they are commonly given.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so",
    ],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
}


def align(text: list, template: list) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, ascending in both lists."""
    pairs, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        ours, theirs = Counter(text[a:b]), Counter(template[c:d])
        at = {w: i for i, w in enumerate(template[c:d], c) if theirs[w] == 1 and ours[w] == 1}
        anchors = [(i, at[w]) for i, w in enumerate(text[a:b], a) if w in at]
        # Longest increasing subsequence: piles as in the card game.
        tops, piles, before = [], [], {}
        for pair in anchors:
            pile = bisect_left(tops, pair[1])
            tops[pile:pile + 1] = [pair[1]]
            piles[pile:pile + 1] = [pair]
            before[pair] = piles[pile - 1] if pile else None
        chain, pair = [], piles[-1] if piles else None
        while pair:
            chain.append(pair)
            pair = before[pair]
        if not chain:
            continue
        pairs += chain
        edges = [(a - 1, c - 1), *reversed(chain), (b, d)]
        todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(pairs)


def _regions(held: np.ndarray, need: int, width: int) -> list[tuple[int, int]]:
    """Word ranges where ``need`` of ``width`` neighbouring words are words of the template."""
    at = np.flatnonzero(held)
    if len(at) < need:
        return []
    dense = np.flatnonzero(at[need - 1:] - at[:len(at) - need + 1] < width)
    found: list[tuple[int, int]] = []
    for i in dense.tolist():
        low, high = int(at[i]), int(at[i + need - 1]) + 1
        if found and low < found[-1][1]:
            found[-1] = (found[-1][0], high)
        else:
            found.append((low, high))
    return found


def _starts(text: list, template: list, need: int) -> list[int]:
    """Words of the template where the next ``2 * len(template)`` words hold ``need`` of its words, repeats counted."""
    width, wanted, held = 2 * len(template), Counter(template), Counter()
    common, found = 0, []
    for i in range(len(text) - 1, -1, -1):
        held[text[i]] += 1
        common += held[text[i]] <= wanted[text[i]]
        if i + width < len(text):
            gone = text[i + width]
            common -= held[gone] <= wanted[gone]
            held[gone] -= 1
        if common >= need and text[i] in wanted:
            found.append(i)
    return found[::-1]


def _tight(notice: tuple[int, int, int]) -> int:
    """Aligned words less the others between them."""
    first, last, aligned = notice
    return 2 * aligned - (last - first + 1)


def _notices(text: list, template: list, need: int) -> list[tuple[int, int, int]]:
    """First word, last word and aligned words of each notice, in order; notices do not overlap.

    Several notices in a row leave no word that occurs once, so the text is
    aligned in overlapping windows.  The shorter ones hold a single notice
    even where the next one follows at once.
    """
    size = len(template)
    found: list[tuple[int, int, int]] = []
    best = None
    for start in _starts(text, template, need):
        if best and start > best[0] + size // 2:
            found.append(best)
            best = None
        if found and start <= found[-1][1] or best and best[2] == best[1] - best[0] + 1 == size:
            continue
        for width in (2 * size, size + size // 2, size):
            pairs = align(text[start:start + width], template)
            if len(pairs) >= need:
                one = (start + pairs[0][0], start + pairs[-1][0], len(pairs))
                # An earlier notice goes first; of overlapping ones, that with fewer words between its pairs.
                if not best or one[1] < best[0] or one[0] <= best[1] and _tight(one) > _tight(best):
                    best = one
    return found + [best] if best else found


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None,
                  least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """License notices in the texts of ``docs``: one row per ``doc_id``, notice and ``license``.

    ``begin`` and ``size`` are its bytes in the text, and ``coverage`` is the
    share of the template found there.  Where notices overlap, the one with
    more words of its template stays.  Texts without a notice, null and empty
    ones have no row; repeated rows are looked at one by one.
    """
    listed = [(name, template) for name, many in (templates or TEMPLATES).items() for template in many]
    block = pa.array([template for _, template in listed], pa.string())
    data, offsets = text_bytes(block)
    words = split(SMALL_LETTERS[data], offsets, PUNCTUATION)
    wanted = [words.hash[words.text == i] for i in range(len(listed))]

    def work(rows: pa.RecordBatch) -> dict:
        data, offsets = text_bytes(rows.column(1))
        words = split(SMALL_LETTERS[data], offsets, PUNCTUATION)
        found = []
        for (name, _), template in zip(listed, wanted):
            need = max(1, int(np.ceil(least_coverage * len(template))))
            for low, high in _regions(np.isin(words.hash, template), need, 2 * len(template)):
                # Texts border on each other in the block; a notice lies in one of them.
                cuts = [low, *(np.flatnonzero(np.diff(words.text[low:high])) + low + 1).tolist(), high]
                for a, b in zip(cuts, cuts[1:]):
                    for first, last, n in _notices(words.hash[a:b].tolist(), template.tolist(), need):
                        found.append((int(words.text[a]), a + first, a + last, name, n, n / len(template)))
        found.sort(key=lambda f: (f[0], -f[4], f[1], f[3]))
        best: list[tuple] = []
        for one in found:
            if not any(one[1] <= other[2] and other[1] <= one[2] for other in best if other[0] == one[0]):
                best.append(one)
        text = np.array([f[0] for f in best], dtype=np.int64)
        begin = words.start[[f[1] for f in best]] if best else text
        return {"doc_id": rows.column(0).take(pa.array(text)), "license": pa.array([f[3] for f in best], pa.string()),
                "begin": begin - offsets[text], "size": (words.end[[f[2] for f in best]] if best else text) - begin,
                "coverage": pa.array([f[5] for f in best], pa.float64())}

    schema = T.StructType([docs.schema["doc_id"], T.StructField("license", T.StringType()),
                           T.StructField("begin", T.LongType()), T.StructField("size", T.LongType()),
                           T.StructField("coverage", T.DoubleType())])
    return map_text(docs.select("doc_id", "text"), schema, work)
