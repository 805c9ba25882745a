"""Vectorised words and shingles of whole Arrow text columns.

Texts are cut into blocks of bounded size, so memory does not depend on the
batch, and every step runs over the bytes of a block at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# ASCII white space; everything else belongs to a word.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# ASCII bytes that are no letters or digits; bytes of other scripts are kept.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

# Each byte with A to Z in lower case, for work that needs the text's own byte positions.
SMALL_LETTERS = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)

_powers = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        table = np.full(max(n, 2 * len(_powers[base])), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def binary_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column without nulls in a row, and where each value begins."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], dtype=np.int64)[values.offset:values.offset + len(values) + 1] \
        if len(values) else np.zeros(1, dtype=np.int64)
    if values.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    return np.frombuffer(values.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins; a null is empty."""
    return binary_bytes(pc.fill_null(texts, ""))


def text_blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``BLOCK_BYTES`` of text, one row at least."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span [start, end)."""
    values = (data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts])


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of every run of ``size`` bytes."""
    if len(data) < size:
        return np.zeros(0, dtype=np.uint64)
    values = (data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)])
    return mix((sums[size:] - sums[:-size]) * _power(_INVERSE, len(data) - size + 1))


@dataclass
class Words:
    """Words of a block of texts: text number, byte span and hash of each."""

    n_texts: int
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.n_texts)


def split(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    """Words between separator bytes; a word never crosses two texts."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    text = np.searchsorted(offsets, starts, side="right") - 1
    return Words(len(offsets) - 1, text, starts, ends, span_hashes(data, starts, ends))


def normal_words(texts: pa.Array) -> Words:
    """Lower-case words without punctuation, the units that similarity is measured on."""
    return split(*text_bytes(pc.utf8_lower(pc.fill_null(texts, ""))), PUNCTUATION)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of ``size`` words within one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        total = total * np.uint64(_BASE) + words.hash[j:j + n]
    first = np.flatnonzero(words.text[:n] == words.text[size - 1:])
    return first, mix(total[first])


def shingle_sets(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted by text and hash: (text number, hash).

    A text of fewer words than ``size`` has its whole word sequence as one
    shingle; a text without words has none.
    """
    first, hashes = windows(words, size)
    text = words.text[first]
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        begin = np.concatenate([[0], np.cumsum(counts)])[short]
        whole = [mix(np.array([hash(tuple(words.hash[b:b + c].tolist())) & (2**64 - 1)], dtype=np.uint64))[0]
                 for b, c in zip(begin, counts[short])]
        text, hashes = np.concatenate([text, short]), np.concatenate([hashes, np.array(whole, dtype=np.uint64)])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]
