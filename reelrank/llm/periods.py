"""Find stretches of text that repeat themselves, such as a phrase written over and over.

Squares (a stretch followed by its copy) are caught while the words of a text
are appended.  Each completed block of 2, 4, 8, ... words has a catcher, which
watches whether the block comes back one to two block lengths later.  If it
does, the two places are compared backwards and forwards: the words that agree
form a square, and it grows as long as appended words agree with those one
period earlier.  Overlapping squares of one period are one run.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.frames import map_text
from reelrank.llm.words import WHITE_SPACE, Words, split, text_bytes

MIN_WORDS = 24
MIN_REPEATS = 3
# Words appended at a time, which bounds the memory of one step.
STRIP_WORDS = 1 << 16

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])

# Hashes are polynomials modulo two primes; they only find places to compare, and runs are checked word by word.
_PRIMES = np.array([[2147483647], [2147483629]], dtype=np.uint64)
_BASES = (1103515245, 1812433253)


@lru_cache(maxsize=1)
def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of each base modulo its prime."""
    table = np.ones((2, n), dtype=np.uint64)
    known = 1
    while known < n:
        more = min(known, n - known)
        step = np.array([[pow(base, known, int(prime))] for base, prime in zip(_BASES, _PRIMES.ravel())], np.uint64)
        table[:, known:known + more] = table[:, :more] * step % _PRIMES
        known += more
    return table


class SquareCatcher:
    """The repetitions of a word sequence, up to date after each ``append``."""

    def __init__(self, capacity: int, longest: int):
        """``capacity`` words will be appended, and no repetition is longer than ``longest``."""
        self.longest = longest
        self.size = 0
        self.words = np.zeros(capacity, dtype=np.int64)
        self.powers = _powers(1 << capacity.bit_length())
        self.sums = np.zeros((2, capacity + 1), dtype=np.uint64)
        self.squares = np.zeros((0, 3), dtype=np.int64)  # start, end, period

    def append(self, words: np.ndarray) -> None:
        before, self.size = self.size, self.size + len(words)
        new = slice(before, self.size)
        self.words[new] = words
        terms = np.cumsum((words.astype(np.uint64) + np.uint64(1)) % _PRIMES * self.powers[:, new] % _PRIMES, axis=1)
        self.sums[:, before + 1:self.size + 1] = (terms + self.sums[:, before:before + 1]) % _PRIMES
        growing = self.squares[:, 1] == before
        _, end, period = self.squares[growing].T
        self.squares[growing, 1] += self._agree(end - period, end)
        block = 1
        while MIN_REPEATS * block <= self.longest and 2 * block <= self.size:
            self._catch(block, before)
            block *= 2

    def _equal(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether the ``length`` words from ``a`` and from the later ``b`` have one hash."""
        first = (self.sums[:, a + length] + _PRIMES - self.sums[:, a]) % _PRIMES
        second = (self.sums[:, b + length] + _PRIMES - self.sums[:, b]) % _PRIMES
        return (first * self.powers[:, b - a] % _PRIMES == second).all(axis=0)

    def _agree(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """Words that agree from ``a`` and ``b`` on, or before both."""
        limit = a if back else self.size - b
        length = np.zeros(len(a), dtype=np.int64)
        step = 1 << int(limit.max(initial=0)).bit_length()
        while step:
            fits = np.flatnonzero(length + step <= limit)
            shift = -length[fits] - step if back else length[fits]
            length[fits[self._equal(a[fits] + shift, b[fits] + shift, step)]] += step
            step //= 2
        return length

    def _catch(self, block: int, before: int) -> None:
        """Compare blocks of one size with the places that the words after ``before`` complete."""
        low, high = max(before - block + 1, block), self.size - block + 1
        if low >= high:
            return
        place = np.arange(max(low - block, block), high)
        owner = (place // block - 1) * block
        # Few places begin and end with the words of the block; only those need its hash.
        last = block - 1
        hit = (self.words[owner] == self.words[place]) & (self.words[owner + last] == self.words[place + last])
        likely = np.flatnonzero(hit)
        hit[likely] = self._equal(owner[likely], place[likely], block)
        # A block whose predecessor came back at the same distance belongs to a square already caught.
        first = hit.copy()
        first[block:] &= ~hit[:-block]
        first &= place >= low
        owner, place = owner[first], place[first]
        # Inside a run of a shorter period, only multiples of that period can come back.
        runs = self.squares[self.squares[:, 2] <= block]
        if len(runs) and len(owner):
            runs = runs[np.argsort(runs[:, 0])]
            reach = np.concatenate([[0], np.maximum.accumulate(runs[:, 1])])
            new = reach[np.searchsorted(runs[:, 0], owner, side="right")] < place + block
            owner, place = owner[new], place[new]
        end = place + self._agree(owner, place)
        found = np.stack([owner - self._agree(owner, place, back=True), end, place - owner], axis=1)
        squares = np.concatenate([self.squares, found])
        self.squares = squares[(squares[:, 1] == self.size) | self._is_run(squares)]

    @staticmethod
    def _is_run(squares: np.ndarray) -> np.ndarray:
        start, end, period = squares.T
        return end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * period)

    def runs(self) -> np.ndarray:
        """(start, end, period) of all runs by start and period, each with its smallest period."""
        found = {}
        for start, end, period in np.unique(self.squares[self._is_run(self.squares)], axis=0).tolist():
            same = self.words[start:end - period] == self.words[start + period:end]
            cuts = np.flatnonzero(np.diff(same, prepend=False, append=False)).tolist()
            for low, high in zip(cuts[::2], cuts[1::2]):
                whole = (start + low, start + high + period)
                found[whole] = min(period, found.get(whole, period))
        runs = np.array(sorted((a, p, b) for (a, b), p in found.items()), dtype=np.int64).reshape(-1, 3)[:, [0, 2, 1]]
        return runs[self._is_run(runs)]


def _word_numbers(data: np.ndarray, words: Words) -> np.ndarray:
    """A number for each word, equal for equal words only."""
    ends = np.concatenate([[0], np.cumsum(words.end - words.start)])
    spelled = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words.start), [
        None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[~WHITE_SPACE[data]])])
    return spelled.dictionary_encode().indices.to_numpy().astype(np.int64)


def _joined(data: np.ndarray, words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    size = words.end - words.start
    kept = np.repeat(keep, size)
    rank = np.repeat(np.cumsum(keep) - 1, size)[kept]
    text = np.full(int(size[keep].sum()) + int(keep.sum()), 0x20, dtype=np.uint8)
    text[np.arange(len(rank)) + rank] = data[~WHITE_SPACE[data]][kept]
    ends = np.cumsum(np.bincount(words.text[keep], weights=size[keep] + 1, minlength=words.n_texts)).astype(np.int64)
    raw, starts = text.tobytes(), np.concatenate([[0], ends[:-1]])
    return pa.array([raw[a:max(a, b - 1)] for a, b in zip(starts, ends)], pa.binary()).cast(pa.string())


def find_runs(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text without their repeats."""
    data, offsets = text_bytes(texts)
    words = split(data, offsets, WHITE_SPACE)
    counts = words.counts()
    # Texts are laid end to end, each closed by a number of its own, which no run can hold.
    numbers = np.arange(len(words.text) + words.n_texts, dtype=np.int64) + len(words.text)
    numbers[np.arange(len(words.text)) + words.text] = _word_numbers(data, words)
    catcher = SquareCatcher(len(numbers), int(counts.max(initial=0)))
    for at in range(0, len(numbers), STRIP_WORDS):
        catcher.append(numbers[at:at + STRIP_WORDS])
    start, end, period = catcher.runs().T
    begin = np.concatenate([[0], np.cumsum(counts + 1)])
    text = np.searchsorted(begin, start, side="right") - 1
    repeats = np.zeros(len(numbers) + 1, dtype=np.int64)
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, end, -1)
    keep = np.cumsum(repeats)[np.arange(len(words.text)) + words.text] == 0
    fields = [pa.array(values) for values in (start - begin[text], end - start, period)]
    ends = np.searchsorted(text, np.arange(words.n_texts + 1)).astype(np.int32)
    runs = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, RUN.fieldNames()))
    return runs, _joined(data, words, keep)


def periodic_runs(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Each document's id, its ``runs`` and its text without their repeats (``collapsed``).

    A run is a stretch of words that equals itself shifted by its smallest
    period, as far as that holds, with ``MIN_WORDS`` words and ``MIN_REPEATS``
    periods or more; ``start`` counts words from 0, and runs come by start and
    period.  ``collapsed`` leaves out what follows the first period of any run
    and joins the other words with single spaces.  A null or empty text has no
    runs and collapses to an empty one.  Texts are searched whole; one of any
    length takes memory in proportion to it.  Repeated rows are each judged by
    themselves, and other columns are ignored.
    """
    schema = T.StructType([docs.schema[id_column], T.StructField("runs", T.ArrayType(RUN)),
                           T.StructField("collapsed", T.StringType())])

    def work(block: pa.RecordBatch) -> dict:
        runs, collapsed = find_runs(block.column(1))
        return {id_column: block.column(0), "runs": runs, "collapsed": collapsed}

    return map_text(docs.select(id_column, "text"), schema, work)


def run_summary(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Number of runs, the run with most periods, and digests of all runs and of the collapsed text.

    Runs with equally many periods: the first one counts, then the shorter period.
    """
    # Exponents are compared as fractions, by cross multiplication.
    most = F.expr("aggregate(runs, runs[0], (a, r) -> if(r.length * a.period > a.length * r.period, r, a))")
    lines = F.expr(r"array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    found = periodic_runs(docs, id_column).withColumn("most", F.when(F.size("runs") > 0, most))
    return found.select(
        id_column, F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
