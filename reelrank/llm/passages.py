"""Find passages that several documents share, word for word or with small edits.

Shared passages begin and end anywhere, also inside a sentence, so paragraphs
are cut by what the corpus repeats:

1. Of every ``REACH`` neighbouring runs of ``GRAM`` words, the one with the
   lowest hash is a seed.  Equal passages choose equal seeds, so a passage of
   ``GRAM + REACH - 1`` words has one that other documents hold too.
2. Where the same documents hold two neighbouring seeds and all words between
   them, nothing more has to be looked up.  Elsewhere a passage begins, ends or
   was edited, and the runs of ``GRAM`` words between the seeds show to the
   word where.  A paragraph is cut wherever documents begin or cease to share
   the text.
3. MinHash bands bring similar paragraphs together, exact Jaccard similarity
   decides, and of each connected group only the first paragraph stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.frames import keep, map_text, numbered
from reelrank.llm.similarity import similar_texts
from reelrank.llm.words import PUNCTUATION, SMALL_LETTERS, Words, mix, split, text_bytes, windows

LEAST_WORDS = 30
LEAST_PART = 5
GRAM = 8
REACH = 16

_GRAMS = T.StructType([T.StructField("row", T.LongType()), T.StructField("number", T.IntegerType()),
                       T.StructField("gram", T.LongType()), T.StructField("next", T.IntegerType()),
                       T.StructField("new", T.BooleanType())])


def _words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    return split(SMALL_LETTERS[data], offsets, PUNCTUATION)


def _gram_rows(block: pa.RecordBatch, words: Words, first: np.ndarray, value: np.ndarray, after: np.ndarray) -> dict:
    text = words.text[first]
    order = np.lexsort((first, value, text))
    new = np.ones(len(first), dtype=bool)
    new[order[1:]] = (np.diff(text[order]) != 0) | (np.diff(value[order]) != 0)
    return {"row": block.column(0).take(pa.array(text)), "number": first - np.searchsorted(words.text, text),
            "gram": value.view(np.int64), "next": after.astype(np.uint32).view(np.int32), "new": new}


def seeds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the runs of words that are lowest among ``REACH`` neighbours of their text."""
    first, value = windows(words, GRAM)
    if len(value) < REACH:
        return first[:0], value[:0]
    neighbours = np.lib.stride_tricks.sliding_window_view
    whole = words.text[first[:1 - REACH]] == words.text[first[REACH - 1:]]
    lowest = np.where(whole, neighbours(value, REACH).min(axis=1), np.uint64(0))
    chosen = neighbours(np.pad(lowest, REACH - 1), REACH).max(axis=1) == value
    return first[chosen], value[chosen]


def _seed_rows(rows: DataFrame) -> DataFrame:
    """All seeds, each with a hash of the words from it to the next seed of its text."""
    def work(block: pa.RecordBatch) -> dict:
        words = _words(block.column(1))
        first, value = seeds(words)
        # Words count by their hash times an odd number for their distance, so their order matters.
        numbers = np.arange(len(words.hash), dtype=np.uint64)
        plain, placed = (np.append(np.uint64(0), np.cumsum(v)) for v in (words.hash, words.hash * numbers))
        low, high = first[:-1], first[1:]
        total = plain[high] - plain[low]
        between = mix(2 * (placed[high] - placed[low] - total * low.astype(np.uint64)) + total) ^ value[1:]
        after = np.zeros(len(first), dtype=np.uint64)
        after[:-1] = np.where(words.text[low] == words.text[high], between, np.uint64(0))
        return _gram_rows(block, words, first, value, after)

    return map_text(rows.select("row", "text"), _GRAMS, work)


def _shared(found: DataFrame) -> DataFrame:
    """For each row, the places of its grams that other rows hold too.

    ``count`` and ``origin`` say how many rows hold a gram and which,
    ``same`` whether the same words follow it everywhere.
    """
    # Short digests will do, as they only decide where to look closer.
    # Written first, so that adaptive execution can split the join where a gram stands in very many documents.
    repeated = keep(found.groupBy("gram").agg(
        F.count_if("new").alias("count"), F.bit_xor(F.when(F.col("new"), F.hash("row"))).alias("origin"),
        (F.min("next") == F.max("next")).alias("same")).where("count > 1"), "passages")
    return (found.drop("next", "new").join(repeated, "gram").groupBy("row")
            .agg(F.collect_list(F.struct("number", "count", "origin", "same")).alias("shared")))


class _Sharing:
    """What is known of each word's run of ``GRAM`` words: how many rows hold it, and which."""

    def __init__(self, words: Words, shared: pa.Array):
        self.words = words
        self.count, self.origin = np.zeros((2, len(words.text)), dtype=np.int64)
        same = self._add(shared)
        first, _ = seeds(words)
        low, high = first[:-1], first[1:]
        one_text = words.text[low] == words.text[high]
        alike = one_text & (self.count[low] == self.count[high]) & (self.origin[low] == self.origin[high])
        some = (self.count[low] > 0) | (self.count[high] > 0)
        self.first, self.alike = first, alike
        self.settled, self.open = alike & some & same[low], one_text & some & ~(alike & same[low])

    def _add(self, lists: pa.Array) -> np.ndarray:
        """Enter the places of ``lists`` (one list for each text); which of them are followed by the same words."""
        owner = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
        number, count, origin, same = (c.to_numpy(zero_copy_only=False) for c in lists.flatten().flatten())
        at = np.searchsorted(self.words.text, owner) + number
        # Not every document that holds a run looks it up, so the largest count is the right one.
        more = count > self.count[at]
        self.count[at[more]], self.origin[at[more]] = count[more], origin[more]
        follows = np.zeros(len(self.count), dtype=bool)
        follows[at] = same
        return follows

    def unknown(self) -> np.ndarray:
        """Words between seeds that other rows share differently, and before the first and after the last seed."""
        text, first = self.words.text, self.first
        border = np.diff(text[first], prepend=-1, append=-1) != 0
        held = self.count[first] > 0
        low, high, other = first[:-1][self.open], first[1:][self.open], ~self.alike[self.open]
        # A passage begins up to REACH words before the first seed that all its documents choose, and ends as far
        # behind the last.  Seeds in between depend on the words outside it.
        fewer, more = self.count[low], self.count[high]
        low, high = (np.where(other & (fewer <= more), np.minimum(low, high - REACH), low),
                     np.where(other & (more <= fewer), np.maximum(high, low + REACH), high))
        head, tail = first[border[:-1] & held], first[border[1:] & held]
        owner = np.concatenate([text[first[:-1][self.open]], text[head], text[tail]])
        begin, end = np.searchsorted(text, owner), np.searchsorted(text, owner, side="right")
        low = np.concatenate([low, np.zeros_like(head), tail])
        high = np.concatenate([high, head, np.full_like(tail, len(text))])
        change = np.zeros(len(text) + 1, dtype=np.int64)
        np.add.at(change, np.maximum(low, begin), 1)
        np.add.at(change, np.minimum(high + 1, end), -1)
        return np.cumsum(change[:-1]) > 0

    def complete(self, gaps: pa.Array) -> None:
        """Enter what was looked up between seeds, and what needed no look."""
        low, high = self.first[:-1][self.settled], self.first[1:][self.settled]
        size = high - low
        at = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        self.count[at], self.origin[at] = np.repeat(self.count[low], size), np.repeat(self.origin[low], size)
        self._add(gaps)


def _gap_rows(rows: DataFrame) -> DataFrame:
    """The runs of words that seeds (``shared``) leave open."""
    def work(block: pa.RecordBatch) -> dict:
        words = _words(block.column(1))
        first, value = windows(words, GRAM)
        near = _Sharing(words, block.column(2)).unknown()[first]
        return _gram_rows(block, words, first[near], value[near], np.zeros(int(near.sum()), dtype=np.uint64))

    return map_text(rows.select("row", "text", "shared"), _GRAMS, work)


def pieces(words: Words, count: np.ndarray, origin: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each paragraph and the word after its last.

    ``count`` says how many documents hold the run of words that starts at a
    word, 0 if no other one does, and ``origin`` which.
    """
    n = len(count)
    held = np.concatenate([count > 0, np.zeros(GRAM, dtype=bool)]).astype(np.int64)
    held[GRAM:] -= count > 0
    covered = np.cumsum(held)[:n] > 0
    # Documents that join share the text from the first word of a run, those that leave up to the last.
    more, less = np.diff(count, prepend=0), np.diff(count, append=0)
    other = (more == 0) & (np.diff(origin, prepend=0) != 0)
    new = np.zeros(n + GRAM, dtype=bool)
    new[:n] = (more > 0) | other | (np.diff(words.text, prepend=-1) != 0)
    new[GRAM:] |= less < 0
    new[GRAM - 1:-1] |= other
    begin = np.flatnonzero(new[:n])
    text, inside, size = words.text[begin], covered[begin], np.diff(np.append(begin, n))
    same = np.diff(text, prepend=-1) == 0
    after_shared = same & np.append(False, inside[:-1])
    before_shared = np.append(same[1:] & inside[1:], False)
    # A few new words between shared ones are an edit.
    linked = inside | (size < LEAST_PART) & after_shared & before_shared
    run = np.cumsum(~(same & linked & np.append(False, linked[:-1])))
    long = np.bincount(run, weights=size)[run] >= least_words
    # Edits and scraps go with the paragraph before them if it stays similar to its copies.
    joined = linked & (size < LEAST_PART) & after_shared & (np.append(0, size[:-1]) >= 4 * LEAST_PART)
    end = np.append(begin[1:], n)
    end[:-1] = np.where(joined[1:], end[1:], end[:-1])
    good = inside & long & ~joined & (end - begin >= LEAST_PART)
    return begin[good], end[good]


def _paragraphs(rows: DataFrame, least_words: int) -> DataFrame:
    """Paragraphs in runs of at least ``least_words`` repeated words (``shared`` and ``gaps``), with their text."""
    def work(block: pa.RecordBatch) -> dict:
        data, offsets = text_bytes(block.column(2))
        words = _words(block.column(2))
        known = _Sharing(words, block.column(3))
        known.complete(block.column(4))
        begin, end = pieces(words, known.count, known.origin, least_words)
        text = words.text[begin]
        starts, ends = words.start[begin], words.end[end - 1]
        whole = data.tobytes()
        return {"row": block.column(0).take(pa.array(text)), "doc_id": block.column(1).take(pa.array(text)),
                "begin": starts - offsets[text], "size": ends - starts, "n_words": end - begin,
                "text": pa.array([whole[s:e].decode() for s, e in zip(starts, ends)], pa.string())}

    schema = T.StructType([T.StructField("row", T.LongType()), rows.schema["doc_id"], T.StructField("begin", T.LongType()),
                           T.StructField("size", T.LongType()), T.StructField("n_words", T.LongType()),
                           T.StructField("text", T.StringType())])
    return map_text(rows.select("row", "doc_id", "text", "shared", "gaps"), schema, work)


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, stored: bool = False) -> DataFrame:
    """One row for each passage of ``docs`` (``doc_id``, ``text``) that repeats an earlier one.

    ``begin`` and ``size`` say which bytes of the text to remove, ``n_words``
    how many words they hold, and ``first_doc_id`` where the passage stays: in
    the document with the smallest id, null last.  Documents without such a
    passage have no row, nor have null and empty texts.  Repeated rows are
    documents of their own, of which the first keeps its passages.  ``stored``
    says that ``docs`` is read from files, which saves a copy of them.
    """
    rows = numbered(docs.select("doc_id", "text"), "passages", stored).select("row", "document.*")
    shared = keep(_shared(_seed_rows(rows)), "passages")
    gaps = _shared(keep(_gap_rows(rows.join(shared, "row")), "passages")).withColumnRenamed("shared", "gaps")
    known = shared.join(gaps, "row", "left")
    paragraphs = keep(_paragraphs(rows.join(known, "row"), least_words)
                      .withColumn("paragraph", F.monotonically_increasing_id()), "passages")
    classes = similar_texts(paragraphs.select(F.col("paragraph").alias("row"), "text"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "begin")
    placed = (classes.where("links > 0").select(F.col("row").alias("paragraph"), "class")
              .join(paragraphs.drop("text"), "paragraph").withColumn("place", place))
    firsts = placed.groupBy("class").agg(F.min("place").alias("first"))
    return (placed.join(firsts, "class").where("place != first")
            .select("doc_id", "begin", "size", "n_words", F.col("first.doc_id").alias("first_doc_id")))
