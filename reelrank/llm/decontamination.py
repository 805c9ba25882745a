"""Find benchmark passages in documents, also where some of their words were replaced.

A spaced seed is a mask over consecutive words whose zeros are ignored, so a
replaced word under a zero does not change the hash.  The masks below are
chosen so that any 13 words with up to 3 replaced still match one of them,
and shorter items with as large a share; items under 6 words match whole.
Seeds shared by a document and a benchmark item put both on one diagonal,
and the words around it are then compared one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.bits import mask_table
from reelrank.llm.frames import keep, map_text
from reelrank.llm.words import Words, mix, normal_words

# Each mask with the fewest and most words of the items that it is for.
MASKS = [("111011", 11, np.inf), ("111000101", 11, np.inf), ("101101001", 11, np.inf),
         ("10111", 6, 10), ("111001", 6, 10),
         ("11111", 5, 5), ("1111", 4, 4), ("111", 3, 3), ("11", 2, 2), ("1", 1, 1)]
STRETCH = 13
SHORTEST_EDITED = 6  # items of fewer words have to be there unchanged
MOST_REPLACED = 3
REACH = STRETCH  # words kept on either side of the seeds of a run
FILTER_SLOTS = 1 << 19  # of 63 bits each
_FILTER_BITS = 63


def seed_hashes(words: Words, sizes: list[int] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every seed, by first word.

    With ``sizes``, texts are searched by the masks for items of these sizes;
    else they are items themselves, each with the masks for its own size.
    """
    firsts, hashes, counts = [], [], words.counts()
    for mask, fewest, most in MASKS:
        fits = lambda size: (size >= fewest) & (size <= most)
        if sizes is not None and not any(map(fits, sizes)):
            continue
        n = len(words.hash) - len(mask) + 1
        if n <= 0:
            continue
        total = np.full(n, int(mask, 2), dtype=np.uint64)
        for j, used in enumerate(mask):
            if used == "1":
                total = mix(total) + words.hash[j:j + n]
        first = np.flatnonzero(words.text[:n] == words.text[len(mask) - 1:])
        if sizes is None:
            first = first[fits(counts)[words.text[first]]]
        firsts.append(first)
        hashes.append(mix(total[first]))
    if not firsts:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    first, value = np.concatenate(firsts), np.concatenate(hashes)
    order = np.argsort(first, kind="stable")
    return first[order], value[order]


def _filter_place(value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return ((value >> np.uint64(40)) % np.uint64(FILTER_SLOTS)).astype(np.int64), (value % np.uint64(_FILTER_BITS)).astype(np.int64)


def text_key(text: str | Column = "text") -> list[Column]:
    """Columns that identify a text; leaks depend on nothing else."""
    return [F.xxhash64(text).alias("_key1"), F.hash(text).alias("_key2"), F.length(text).alias("_key3")]


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """``item_id``, its words, and each seed with its position.  Null and empty items have none."""
    item = benchmark.schema["item_id"]
    schema = T.StructType([item, T.StructField("item_words", T.ArrayType(T.LongType())),
                           T.StructField("seeds", T.ArrayType(T.LongType())),
                           T.StructField("places", T.ArrayType(T.IntegerType()))])

    def work(block: pa.RecordBatch) -> dict:
        words = normal_words(block.column(1))
        first, value = seed_hashes(words)
        begin = np.concatenate([[0], np.cumsum(words.counts())])
        cut = np.searchsorted(words.text[first], np.arange(words.n_texts + 1))
        lists = lambda ends, values: pa.LargeListArray.from_arrays(ends, pa.array(values))
        return {item.name: block.column(0), "item_words": lists(begin, words.hash.view(np.int64)),
                "seeds": lists(cut, value.view(np.int64)), "places": lists(cut, first - begin[words.text[first]])}

    return map_text(benchmark.select("item_id", "text"), schema, work)


def seed_runs(docs: DataFrame, filter_masks: np.ndarray, sizes: list[int]) -> DataFrame:
    """Runs of neighbouring seeds for items of ``sizes`` that pass the filter, with the words around them.

    A run has the key of its text, its first word ``begin``, the hashes of its
    ``words``, and its ``seeds`` with their ``places`` in ``words``.
    """
    held = docs.sparkSession.sparkContext.broadcast(filter_masks)  # FILTER_SLOTS x 8 bytes
    lists = {"words": T.LongType(), "seeds": T.LongType(), "places": T.IntegerType()}
    keys = docs.select(*text_key(), "text")
    schema = T.StructType([*keys.schema.fields[:3], T.StructField("begin", T.LongType())]
                          + [T.StructField(c, T.ArrayType(t)) for c, t in lists.items()])

    def work(block: pa.RecordBatch) -> dict:
        words = normal_words(block.column(3))
        first, value = seed_hashes(words, sizes)
        slot, bit = _filter_place(value)
        hit = (held.value[slot] >> bit) & 1 == 1
        first, value = first[hit], value[hit]
        new = np.ones(len(first), dtype=bool)
        new[1:] = (np.diff(first) > REACH) | (np.diff(words.text[first]) != 0)
        cut = np.concatenate([np.flatnonzero(new), [len(first)]]).astype(np.int64)
        text = words.text[first[cut[:-1]]]
        begin = np.concatenate([[0], np.cumsum(words.counts())])
        low = np.maximum(first[cut[:-1]] - REACH, begin[text])
        high = np.minimum(first[cut[1:] - 1] + max(len(mask) for mask, *_ in MASKS) + REACH, begin[text + 1])
        each = high - low
        at = np.concatenate([[0], np.cumsum(each)])
        inside = np.arange(at[-1]) - np.repeat(at[:-1] - low, each)
        as_list = lambda ends, values: pa.LargeListArray.from_arrays(ends, pa.array(values))
        return {**{f.name: block.column(i).take(pa.array(text)) for i, f in enumerate(schema.fields[:3])},
                "begin": low - begin[text], "words": as_list(at, words.hash[inside].view(np.int64)),
                "seeds": as_list(cut, value.view(np.int64)),
                "places": as_list(cut, first - np.repeat(low, np.diff(cut)))}

    return map_text(keys, schema, work)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Texts of ``docs`` that hold a passage of ``benchmark``.

    One row per text key, ``item_id`` and alignment, with ``first_word`` of
    the item in the document (negative if its beginning is missing),
    ``item_size`` and ``equal_words``.  A passage counts if 13 words in a row
    agree in all but 3; an item of fewer words has to be there whole, but for
    as large a share of replaced words, and one of under 6 words unchanged.
    Null or empty texts have no leaks; equal texts share their rows.  Texts of
    any length are searched whole.
    """
    items = keep(benchmark_seeds(benchmark), "decontamination")
    seeds = items.select("item_id", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        F.col("s.seeds").alias("seed"), "item_id", F.col("s.places").alias("item_place"))

    def mark(batches):
        for batch in batches:
            slot, bit = _filter_place(batch.column(0).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(np.int64(1) << bit)], ["slot", "mask"])

    masks = mask_table(seeds.select("seed").mapInArrow(mark, "slot long, mask long"), FILTER_SLOTS)
    longest = max(fewest for _, fewest, _ in MASKS)  # no larger sizes need telling apart
    sizes = items.select(F.least(F.size("item_words"), F.lit(longest)).alias("size")).distinct()
    runs = keep(seed_runs(docs, masks, [row["size"] for row in sizes.collect()]), "decontamination")
    run = ["_key1", "_key2", "_key3", "begin"]
    aligned = (runs.select(*run, F.explode(F.arrays_zip("seeds", "places")).alias("s"))
               .select(*run, F.col("s.seeds").alias("seed"), F.col("s.places").alias("place"))
               .join(seeds, "seed")
               .select(*run, "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct())
    # Word i of the item stands beside word i + shift of the run.
    low = F.greatest(F.lit(0), -F.col("shift"))
    high = F.least(F.size("item_words"), F.size("words") - F.col("shift"))
    agree = F.zip_with(F.slice("item_words", low + 1, F.greatest(high - low, F.lit(0))),
                       F.slice("words", low + F.col("shift") + 1, F.greatest(high - low, F.lit(0))),
                       lambda a, b: (a == b).cast("int"))
    stretch = F.least(F.lit(STRETCH), F.size("item_words"))
    best = F.expr("array_max(transform(sequence(0, greatest(size(agree) - stretch, 0)), "
                  "i -> aggregate(slice(agree, i + 1, stretch), 0, (a, b) -> a + b)))")
    return (aligned.join(runs.select(*run, "words"), run).join(items.select("item_id", "item_words"), "item_id")
            .withColumns({"agree": agree, "stretch": stretch})
            .where((F.col("shift") < F.size("words")) & (best * STRETCH >= F.col("stretch") * (STRETCH - MOST_REPLACED))
                   & ((best == F.col("stretch")) | (F.col("stretch") >= SHORTEST_EDITED)))
            .select("_key1", "_key2", "_key3", "item_id", (F.col("begin") + F.col("shift")).alias("first_word"),
                    F.size("item_words").alias("item_size"),
                    F.aggregate("agree", F.lit(0), lambda a, b: a + b).alias("equal_words"))
            .groupBy("_key1", "_key2", "_key3", "item_id", "first_word", "item_size")
            .agg(F.max("equal_words").alias("equal_words")))


def clean_documents(docs: DataFrame, benchmark: DataFrame, fewest_words: int = SHORTEST_EDITED) -> DataFrame:
    """The documents without any benchmark passage, with all their columns.

    Items under ``fewest_words`` words remove nothing: documents hold such short phrases by chance.
    """
    leaks = (find_leaks(docs, benchmark).where(F.col("item_size") >= fewest_words)
             .select("_key1", "_key2", "_key3").distinct())
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), *text_key())
    match = [whole[key].eqNullSafe(leaks[key]) for key in ("_key1", "_key2", "_key3")]
    return whole.join(leaks, match, "left_anti").select("document.*")


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark passage in it; clean documents have none."""
    ids = docs.select("doc_id", *text_key())
    return (ids.join(find_leaks(docs, benchmark), ["_key1", "_key2", "_key3"])
            .drop("_key1", "_key2", "_key3"))
