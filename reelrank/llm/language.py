"""Language identification with bit-sliced n-gram filters.

One Bloom filter per language would need one lookup per language and n-gram.
Here the filters are sliced: each slot holds one bit per language, so ANDing
the slots of an n-gram yields all languages that contain it.  The language
with most n-grams, less the false hits expected of its filter, is the answer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.bits import mask_table
from reelrank.llm.frames import map_text
from reelrank.llm.words import PUNCTUATION, mix, text_bytes

GRAM_BYTES = 5
SLOTS = 1 << 20
HASHES = 3
PLANE = 63  # languages per mask
SAMPLE_DOCUMENTS = 1_000
LEAST_SHARE = 0.01


@dataclass
class LanguageFilters:
    """Languages by bit, and the masks of all slots, one table for each ``PLANE`` languages."""

    languages: list[str]
    masks: np.ndarray

    def false_rate(self) -> np.ndarray:
        """Chance of each language that an n-gram it lacks is found all the same."""
        fill = [((self.masks[i // PLANE] >> (i % PLANE)) & 1).mean() for i in range(len(self.languages))]
        return np.array(fill) ** HASHES


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and value of every run of ``GRAM_BYTES`` bytes, lower case, without punctuation."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(pc.fill_null(texts, "")), "", " ")
    data, offsets = text_bytes(padded)
    data = np.where(PUNCTUATION[data] | ((data >= 48) & (data <= 57)), np.uint8(32), data)
    n = len(data) - GRAM_BYTES + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    value = np.zeros(n, dtype=np.uint64)
    for j in range(GRAM_BYTES):
        value = (value << np.uint64(8)) | data[j:j + n]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    # Runs of separators say nothing, and no n-gram crosses two texts.
    good = (text[:n] == text[GRAM_BYTES - 1:]) & ((data[:n] != 32) | (data[1:n + 1] != 32))
    return text[:n][good], value[good]


def slots_of(value: np.ndarray) -> list[np.ndarray]:
    hashed = mix(value)
    return [((hashed >> np.uint64(20 * i)) & np.uint64(SLOTS - 1)).astype(np.int64) for i in range(HASHES)]


def train_filters(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS,
                  least_share: float = LEAST_SHARE) -> LanguageFilters:
    """Learn the n-grams of each ``lang`` of ``docs`` from about ``sample`` of its texts.

    An n-gram belongs to a language if at least ``least_share`` of the sampled
    texts hold it.  Rows without text or language teach nothing.
    """
    labelled = docs.where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()
    sizes.sort(key=lambda r: (-r["n"], r["lang"]))
    languages = [r["lang"] for r in sizes]
    if not languages:
        return LanguageFilters([], np.zeros((1, SLOTS), dtype=np.int64))
    spark = docs.sparkSession
    numbers = spark.createDataFrame([(r["lang"], i, min(1.0, sample / r["n"]), min(r["n"], sample))
                                     for i, r in enumerate(sizes)], "lang string, bit int, share double, n long")
    dealt = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)
    sampled = labelled.select("lang", "text").join(F.broadcast(numbers), "lang").where(dealt)

    def distinct_grams(block: pa.RecordBatch) -> dict:
        text, value = grams(block.column(1))
        pairs = np.unique(np.stack([text.astype(np.uint64), value]), axis=1)
        bit = np.asarray(block.column(0))[pairs[0].astype(np.int64)]
        both, n = np.unique(np.stack([bit.astype(np.uint64), pairs[1]]), axis=1, return_counts=True)
        return {"bit": both[0].astype(np.int64), "gram": both[1].astype(np.int64), "n": n}

    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("bit", "gram", "n")])
    common = (map_text(sampled.select("bit", "text"), schema, distinct_grams)
              .groupBy("bit", "gram").agg(F.sum("n").alias("n"))
              .join(F.broadcast(numbers.select(F.col("bit").cast("long"), F.col("n").alias("total"))), "bit")
              .where(F.col("n") >= F.greatest(F.lit(2), F.col("total") * least_share)))

    def mark(batches):
        for batch in batches:
            bit, value = (batch.column(i).to_numpy() for i in (0, 1))
            for slot in slots_of(value.astype(np.uint64)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slot + bit // PLANE * SLOTS), pa.array(np.int64(1) << (bit % PLANE))], ["slot", "mask"])

    planes = -(-len(languages) // PLANE)
    masks = mask_table(common.select("bit", "gram").mapInArrow(mark, "slot long, mask long"), planes * SLOTS)
    return LanguageFilters(languages, masks.reshape(planes, SLOTS))


def predict(languages: list[str], planes: np.ndarray, false_rate: np.ndarray, texts: pa.Array) -> dict:
    """The language of each text and the share of its n-grams that the language holds."""
    text, value = grams(texts)
    total = np.bincount(text, minlength=len(texts))
    found = np.zeros((len(languages), len(texts)))
    slots = slots_of(value)
    for plane, masks in enumerate(planes):
        held = masks[slots[0]]
        for slot in slots[1:]:
            held &= masks[slot]
        for i in range(plane * PLANE, min(len(languages), (plane + 1) * PLANE)):
            found[i] = np.bincount(text[(held >> (i % PLANE)) & 1 == 1], minlength=len(texts))
    share = (found - total * false_rate[:, None]) / np.maximum(total * (1 - false_rate[:, None]), 1)
    letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
    known = letters & bool(languages)
    best = share.argmax(axis=0) if languages else np.zeros(len(texts), dtype=np.int64)
    names = np.array([*languages, "und"], dtype=object)
    score = np.clip(share[best, np.arange(len(texts))], 0, 1) if languages else np.zeros(len(texts))
    return {"lang_pred": pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
            "score": np.where(known, score, 0.0)}


def identify_language(docs: DataFrame, filters: LanguageFilters, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every row with ``lang_pred`` and ``score``.

    ``und`` with score 0 stands for a null text, one without letters, or
    filters that learnt no language.  Only the text is looked at.
    """
    held = docs.sparkSession.sparkContext.broadcast(filters.masks)  # SLOTS x 8 bytes a plane
    languages, false_rate = filters.languages, filters.false_rate()

    def work(block: pa.RecordBatch) -> dict:
        return {**dict(zip(keep, block.columns)), **predict(languages, held.value, false_rate, block.column(len(keep)))}

    schema = T.StructType([docs.schema[c] for c in keep]
                          + [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return map_text(docs.select(*keep, F.col("text").alias("text")), schema, work)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, chosen by id, that filters must not learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language with filters learnt from those not held out."""
    filters = train_filters(docs.where(~held_out()))
    found = identify_language(docs.select("doc_id", "text"), filters, ["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
