"""Remove every byte that belongs to a 100-byte string seen earlier in the corpus.

A suffix array of the whole corpus would show all repeats, but it is many
times larger than the corpus.  Here only suffixes that can repeat are sorted:

1. Every 100-byte window chooses the 32 bytes in it with the lowest hash, its
   anchor.  Equal windows choose equal anchors, and neighbouring windows
   mostly share theirs, so a text is a row of stretches, about 35 windows each.
2. Stretches meet by the hash of their anchor.  An anchor found only once
   rules out all its windows.  Of equal stretches, all but the first repeat.
3. What is left are different stretches with one anchor, mostly at the edges
   of repeated passages.  The suffixes that start in them are sorted, and of
   each run that agrees in 100 bytes all but the first repeat.

Repeats within a text are settled before anything is sent, so a text has an
anchor only a few times, and even one that a third of all documents hold is a
small part of the stretches; they are sorted on disk, not gathered.  Anchors with very many different stretches are settled window by
window with a combined minimum instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.frames import keep, map_text
from reelrank.llm.suffixes import equal_runs
from reelrank.llm.words import binary_bytes, gram_hashes, mix, span_hashes, text_bytes

LENGTH = 100
ANCHOR = 32
HOT_STRETCHES = 20_000
SORT_STRETCHES = 20_000
_PIECE = 1 << 23
_PLACE_BITS = 24

_SPAN = [T.StructField("rank", T.LongType()), T.StructField("salt", T.LongType()), T.StructField("at", T.LongType()),
         T.StructField("n", T.IntegerType())]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def stretches(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Stretches of windows with one anchor: text, first window, windows, anchor and content hash."""
    found = []
    for low in range(0, max(len(data) - LENGTH + 1, 0), _PIECE):
        part = data[low:low + _PIECE + LENGTH - 1]
        grams = gram_hashes(part, ANCHOR)
        # Ties go to the leftmost place, wherever the text lies in the buffer.
        places = np.arange(len(grams), dtype=np.uint64)
        lowest = _lowest(((grams >> np.uint64(_PLACE_BITS)) << np.uint64(_PLACE_BITS)) | places, LENGTH - ANCHOR + 1)
        anchor = (lowest & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        start = np.arange(len(anchor)) + low
        text = np.searchsorted(offsets, start, side="right") - 1
        whole = start + LENGTH <= offsets[text + 1]
        new = np.ones(len(anchor), dtype=bool)
        new[1:] = (np.diff(anchor) != 0) | (np.diff(text) != 0)
        first = np.flatnonzero(new & whole)
        # A text's last whole window ends its last stretch.
        after = np.append(np.flatnonzero(new), len(anchor))
        last = np.minimum(after[np.searchsorted(after, first, side="right")] - 1, offsets[text[first] + 1] - LENGTH - low)
        shift = (anchor[first] - first).astype(np.uint64)
        content = mix(span_hashes(part, first, last + LENGTH) + shift)
        found.append((text[first], first + low - offsets[text[first]], last - first + 1, grams[anchor[first]], content))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * 5
    return dict(zip(("text", "start", "n", "anchor", "content"), columns))


def _keyed(docs: DataFrame) -> DataFrame:
    """``rank`` and ``salt`` order documents: by id, null last; texts with one id by hash."""
    return docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("rank"),
                       F.xxhash64("text").alias("salt"), "text")


def _anchored(keyed: DataFrame) -> DataFrame:
    """One row per stretch; ``at`` is its first window.

    Stretches equal to an earlier one of their own text are marked ``again``.
    """
    schema = T.StructType([T.StructField("anchor", T.LongType()), T.StructField("content", T.LongType()),
                           *_SPAN, T.StructField("again", T.BooleanType())])

    def work(block: pa.RecordBatch) -> dict:
        found = stretches(*text_bytes(block.column(2)))
        text, anchor, content, start, n = (found[c] for c in ("text", "anchor", "content", "start", "n"))
        order = np.lexsort((start, content, anchor, text))
        again = np.zeros(len(text), dtype=bool)
        again[order[1:]] = np.all([np.diff(c[order]) == 0 for c in (text, anchor, content)], axis=0)
        # Neighbouring repeats within a text become one row, and meet no others.
        joined = again & np.append(False, again[:-1]) & (np.diff(text, prepend=-1) == 0)
        head = np.flatnonzero(~joined)
        n = np.add.reduceat(n, head) if len(head) else n
        text, anchor, content, start, again = (c[head] for c in (text, anchor, content, start, again))
        rank, salt = (block.column(i).to_numpy()[text] for i in (0, 1))
        own = mix(mix(rank.view(np.uint64)) + salt.view(np.uint64)) + start.view(np.uint64)
        anchor = np.where(again, mix(own), anchor)
        return {"anchor": anchor.view(np.int64), "content": content.view(np.int64), "rank": rank, "salt": salt,
                "at": start, "n": n, "again": again}

    return map_text(keyed.select("rank", "salt", "text"), schema, work)


def _marked(docs: DataFrame) -> DataFrame:
    """Stretches that matter: repeats of an equal one, with null ``anchor``, and those that differ
    from others of their anchor."""
    equal = Window.partitionBy("anchor", "content").orderBy("rank", "salt", "at")
    every = Window.partitionBy("anchor")
    return (_anchored(docs).withColumn("place", F.rank().over(equal))
            .withColumns({"low": F.min("content").over(every), "high": F.max("content").over(every)})
            .where("again or place > 1 or low != high")
            .select(F.when((F.col("place") == 1) & ~F.col("again"), F.col("anchor")).alias("anchor"), "rank", "salt", "at", "n"))


def _by_document(rows: DataFrame, *columns: str) -> DataFrame:
    """One list for each document; its length is bounded by the text's, as repeated rows add nothing to it."""
    return rows.groupBy("rank", "salt").agg(F.collect_set(F.struct(*columns)).alias("parts"))


def _cut_out(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` (stretches) with the bytes that their windows cover."""
    def work(block: pa.RecordBatch) -> dict:
        data, offsets = text_bytes(block.column(1))
        lists = block.column(3)
        text = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        anchor, at, n = (c.to_numpy() for c in lists.flatten().flatten())
        low = offsets[text] + at
        size = n + LENGTH - 1
        ends = np.concatenate([[0], np.cumsum(size)])
        inside = np.arange(ends[-1]) - np.repeat(ends[:-1] - low, size)
        rank, salt = (block.column(i).to_numpy()[text] for i in (0, 2))
        return {"anchor": anchor, "rank": rank, "salt": salt, "at": at, "n": n,
                "bytes": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(n), [
                    None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[inside])])}

    schema = T.StructType([T.StructField("anchor", T.LongType()), *_SPAN, T.StructField("bytes", T.BinaryType())])
    return map_text(docs.join(_by_document(rows, "anchor", "at", "n"), ["rank", "salt"])
                    .select("rank", "text", "salt", "parts"), schema, work)


def _repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that agree with an earlier one, found by sorting the suffixes of stretches.

    Rows come in order of anchor, document and place.  Whole anchors are sorted
    together, ``SORT_STRETCHES`` rows or one anchor at a time.
    """
    held = pa.table({})
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held.num_columns else table
        if held.num_rows >= SORT_STRETCHES:
            anchor = held.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut:
                yield _sort_suffixes(held.slice(0, cut))
                held = held.slice(cut)
    if held.num_rows:
        yield _sort_suffixes(held)


def _sort_suffixes(rows: pa.Table) -> pa.RecordBatch:
    rank, salt, at, n = (rows.column(c).to_numpy() for c in ("rank", "salt", "at", "n"))
    data, offsets = binary_bytes(rows.column("bytes").combine_chunks())
    owner = np.repeat(np.arange(len(n)), n)
    shift = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    window = at[owner] + shift
    place = (rank[owner], salt[owner], window)
    again = np.zeros(len(owner), dtype=bool)
    for run in equal_runs(data, offsets[owner] + shift, LENGTH):
        again[run[1:]] = True
        # A row given twice is one document, not a repeat of itself.
        for other in run[1:]:
            if any(c[other] != c[run[0]] for c in place):
                break
            again[other] = False
    # Neighbouring windows of a stretch become one span.
    begin = np.flatnonzero(again & ~(np.append(False, again[:-1]) & (np.diff(owner, prepend=-1) == 0)))
    count = np.add.reduceat(again, begin) if len(begin) else begin
    return pa.RecordBatch.from_arrays([pa.array(rank[owner[begin]]), pa.array(salt[owner[begin]]), pa.array(window[begin]),
                                       pa.array(count.astype(np.int32))], ["rank", "salt", "at", "n"])


def _repeated_hashes(rows: DataFrame) -> DataFrame:
    """The same for anchors with too many stretches to sort: the first of each window stays.

    Windows are told apart by their own hash and that of their anchor, 128 bits in all.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, rank, salt, at, n = (batch.column(c).to_numpy() for c in ("anchor", "rank", "salt", "at", "n"))
            data, offsets = binary_bytes(batch.column("bytes"))
            owner = np.repeat(np.arange(len(n)), n)
            shift = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            start = offsets[owner] + shift
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[owner]), pa.array(span_hashes(data, start, start + LENGTH).view(np.int64)),
                 pa.array(rank[owner]), pa.array(salt[owner]), pa.array(at[owner] + shift)],
                ["anchor", "hash", "rank", "salt", "at"])

    every = rows.mapInArrow(windows, "anchor long, hash long, rank long, salt long, at long")
    place = F.struct("rank", "salt", "at")
    first = every.groupBy("anchor", "hash").agg(F.min(place).alias("first"))
    return (every.join(first, ["anchor", "hash"]).where(place != F.col("first"))
            .select("rank", "salt", "at", F.lit(1).alias("n")))


def remove_repeats(docs: DataFrame, hot: int = HOT_STRETCHES) -> DataFrame:
    """What is left of each text of ``docs`` (``doc_id``, ``text``) without repeated strings.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept``, the remaining bytes.  A string that starts
    earlier lies in a document with a smaller id (null is the largest) or
    further ahead in the same text.  Different texts with one id are ordered by
    hash; rows that agree in id and text are one document and do not remove
    each other.  A null text is empty.
    """
    keyed = _keyed(docs)
    marked = keep(_marked(keyed), "repeats")
    contested = marked.where("anchor is not null")
    many = contested.groupBy("anchor").agg(F.count(F.lit(1)).alias("stretches")).where(F.col("stretches") > hot)
    cut_out = keep(_cut_out(keyed, contested), "repeats")
    sorted_ = (cut_out.join(many, "anchor", "left_anti").repartition("anchor")
               .sortWithinPartitions("anchor", "rank", "salt", "at")
               .mapInArrow(_repeated_windows, T.StructType(_SPAN)))
    hashed = _repeated_hashes(cut_out.join(many, "anchor", "left_semi"))
    spans = marked.where("anchor is null").select("rank", "salt", "at", "n").union(sorted_).union(hashed)

    def remove(block: pa.RecordBatch) -> dict:
        data, offsets = text_bytes(block.column(1))
        lists = pc.fill_null(pc.list_value_length(block.column(2)), 0).to_numpy(zero_copy_only=False)
        text = np.repeat(np.arange(len(lists)), lists)
        at, n = (c.to_numpy() for c in block.column(2).flatten().flatten())
        low = offsets[text] + at
        change = np.zeros(len(data) + 1, dtype=np.int64)
        np.add.at(change, low, 1)
        np.add.at(change, low + n + LENGTH - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        begins = gone.copy()
        border = np.zeros(len(data) + 1, dtype=bool)
        border[offsets] = True
        begins[1:] &= ~gone[:-1] | border[1:-1]
        sums = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
        kept = np.concatenate([[0], np.cumsum(~gone)])[offsets]
        return {"doc_id": block.column(0), "n_bytes": np.diff(offsets), "n_removed": sums(gone),
                "n_spans": sums(begins), "kept": pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(lists), [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[~gone])])}

    schema = T.StructType([docs.schema["doc_id"]] + [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
                          + [T.StructField("kept", T.BinaryType())])
    return map_text(keyed.join(_by_document(spans, "at", "n"), ["rank", "salt"], "left")
                    .select("doc_id", "text", "parts"), schema, remove)
