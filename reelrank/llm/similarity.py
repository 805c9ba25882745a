"""Jaccard join of documents on five-word shingles, without listing pairs.

1. Equal texts are one node; its copies are only counted.
2. MinHash bands link each node to the smallest node of its buckets, so a
   bucket of n nodes gives n - 1 links.  Nodes connected this way form a
   candidate group, which holds every pair that shares a band.
3. The pairs of a group are compared inside a task on growing parts of their
   MinHash signatures.  A pair is dropped once the posterior probability that
   its similarity reaches the threshold falls below a tolerance; shingle sets
   decide the rest exactly.  Large groups are cut into blocks, and each pair
   of blocks is a task of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.components import components
from reelrank.llm.frames import keep, map_text, numbered
from reelrank.llm.words import mix, normal_words, shingle_sets

THRESHOLD = 0.8
BANDS, ROWS = 32, 5
TOLERANCE = 1e-6
STEP = 32
BLOCK_NODES = 512
BLOCK_SHINGLES = 1 << 20
PACK_NODES = 400

_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))


def minhashes(text: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Signature of each text that has shingles; ``text`` is sorted."""
    if not len(text):
        return np.zeros((0, BANDS * ROWS), dtype=np.uint32)
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), len(_SEEDS)), dtype=np.uint32)
    for i, seed in enumerate(_SEEDS):
        values = (short ^ np.uint32(seed & np.uint64(0xFFFFFFFF))) * np.uint32((seed >> np.uint64(32)) | np.uint64(1))
        out[:, i] = np.minimum.reduceat(values ^ (values >> np.uint32(15)), starts)
    return out


def band_hashes(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    parts = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2]).copy()
    for row in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, row])
    return key


def least_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Fewest equal values among ``compared`` that keep a pair in the race.

    With a uniform prior the similarity has a Beta(m + 1, n - m + 1)
    posterior after m of n values agreed.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    for m in range(compared + 1):
        log = m * np.log(grid) + (compared - m) * np.log1p(-grid)
        weight = np.exp(log - log.max())
        if weight[grid >= threshold].sum() >= tolerance * weight.sum():
            return m
    return compared


_LEAST = {n: least_matches(n) for n in range(STEP, BANDS * ROWS + 1, STEP)}


def similar_pairs(sets: list[np.ndarray], signatures: np.ndarray, left: np.ndarray, right: np.ndarray,
                  threshold: float = THRESHOLD) -> np.ndarray:
    """Which of ``left`` x ``right`` (positions in ``sets``) reach the threshold, as a matrix."""
    alive = np.ones((len(left), len(right)), dtype=bool)
    equal = np.zeros(alive.shape, dtype=np.int16)
    for done in range(0, signatures.shape[1], STEP):
        rows = np.flatnonzero(alive.any(axis=1))
        if not len(rows):
            return alive
        for i in rows:
            equal[i] += (signatures[left[i], done:done + STEP] == signatures[right, done:done + STEP]).sum(axis=1)
        alive &= equal >= _LEAST[done + STEP]
    rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
    if not len(rows):
        return alive
    # Exact sizes of all remaining intersections, as products of 0/1 matrices.
    used = np.union1d(left[rows], right[columns])
    sizes = np.array([len(s) for s in sets])
    values, number = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True)
    owner = np.repeat(np.arange(len(used)), sizes[used])
    common = np.zeros((len(rows), len(columns)), dtype=np.float32)
    width = max(64, (1 << 22) // len(used))
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[order]
    row_at, column_at = np.searchsorted(used, left[rows]), np.searchsorted(used, right[columns])
    for low in range(0, len(values), width):
        part = slice(*np.searchsorted(number, [low, low + width]))
        held = np.zeros((len(used), min(width, len(values) - low)), dtype=np.float32)
        held[owner[part], number[part] - low] = 1
        common += held[row_at] @ held[column_at].T
    total = sizes[left[rows]][:, None] + sizes[right[columns]][None, :] - common
    exact = np.zeros_like(alive)
    exact[np.ix_(rows, columns)] = common >= threshold * total
    return exact & alive


def _links(frame: pd.DataFrame, first: int, second: int) -> pd.DataFrame:
    """Number of linked texts of each node between two blocks, and the smallest node it is connected with."""
    nodes, copies = frame["node"].to_numpy(), frame["copies"].to_numpy()
    sets = [np.asarray(s).view(np.uint64) for s in frame["shingles"]]
    signatures = minhashes(np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets))
    block = frame["block"].to_numpy()
    left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
    links = np.zeros(len(nodes), dtype=np.int64)
    near = similar_pairs(sets, signatures, left, right)
    if first == second:
        np.fill_diagonal(near, False)
        links[left] = near @ copies[right]
    else:
        links[left], links[right] = near @ copies[right], near.T @ copies[left]
    low = nodes.copy()
    while True:
        new = low.copy()
        if near.size:
            top = np.iinfo(np.int64).max
            new[left] = np.minimum(new[left], np.where(near, low[right][None, :], top).min(axis=1))
            new[right] = np.minimum(new[right], np.where(near, new[left][:, None], top).min(axis=0))
        if (new == low).all():
            return pd.DataFrame({"node": nodes, "low": low, "links": links})
        low = new


def similar_texts(texts: DataFrame) -> DataFrame:
    """Similarity classes of ``texts`` (``row``, unique, and ``text``).

    Returns ``row``, ``class`` (its smallest row) and ``links``, the number of
    other rows whose five-word shingles have a Jaccard similarity of at least
    0.8 with this one.  Texts of fewer words are one shingle.  Texts without
    words are linked only if they are equal; nulls count as equal.
    """
    keyed = texts.select("row", F.xxhash64("text").alias("k1"), F.hash("text").alias("k2"),
                         F.length("text").alias("k3"))
    nodes = keep(keyed.groupBy("k1", "k2", "k3").agg(F.min("row").alias("node"), F.count(F.lit(1)).alias("copies")),
                 "similarity")

    def bands_of(block: pa.RecordBatch) -> dict:
        text, shingles = shingle_sets(normal_words(block.column(1)))
        rows, n = np.unique(text, return_counts=True)
        keys = band_hashes(minhashes(text, shingles)).view(np.int64)
        return {"row": block.column(0).take(pa.array(rows)), "shingles": n,
                "bands": pa.LargeListArray.from_arrays(np.arange(len(rows) + 1) * BANDS, pa.array(keys.ravel()))}

    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("shingles", T.LongType()),
                           T.StructField("bands", T.ArrayType(T.LongType()))])
    signed = keep(map_text(texts.select("row", "text"), schema, bands_of), "similarity")
    # Only one row of each set of equal texts goes on.
    members = nodes.select(F.col("node").alias("row"), "copies")
    banded = signed.join(members, "row").select("row", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("row").alias("hub"), F.max("row").alias("last")).where("hub != last")
    near = components(banded.join(hubs, "band").select(F.col("row").alias("a"), F.col("hub").alias("b")))

    # Blocks bound both the nodes and the shingles that meet in a task.
    grouped = near.withColumnRenamed("node", "row").join(signed.select("row", "shingles"), "row")
    sizes = grouped.groupBy("component").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_NODES), F.ceil(F.sum("shingles") / BLOCK_SHINGLES))
        .cast("int").alias("blocks"))
    packs = max(1, math.ceil(grouped.count() / PACK_NODES))
    placed = (grouped.join(sizes, "component").join(members, "row")
              .select("row", "component", "copies", "blocks", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int").alias("block"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("row", "component", "copies", "block", F.least("block", "other").alias("first"),
                      F.greatest("block", "other").alias("second"),
                      F.when(F.col("blocks") > 1, F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")))
                      .otherwise(F.pmod(F.xxhash64("component"), F.lit(packs))).alias("task")))

    def sets_of(block: pa.RecordBatch) -> dict:
        text, shingles = shingle_sets(normal_words(block.column(1)))
        cut = np.searchsorted(text, np.arange(block.num_rows + 1))
        return {"row": block.column(0), "shingles": pa.LargeListArray.from_arrays(cut, pa.array(shingles.view(np.int64)))}

    needed = texts.select("row", "text").join(near.select(F.col("node").alias("row")), "row", "left_semi")
    sets = map_text(needed, T.StructType([T.StructField("row", T.LongType()),
                                          T.StructField("shingles", T.ArrayType(T.LongType()))]), sets_of)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        parts = [_links(part, key[1], key[2]) for key, part in frame.groupby(["component", "first", "second"])]
        return pd.concat(parts)

    links = keep(placed.join(sets, "row").withColumnRenamed("row", "node").groupBy("task")
                 .applyInPandas(compare, "node long, low long, links long"), "similarity")
    classes = components(links.select(F.col("node").alias("a"), F.col("low").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = (nodes.join(counts, "node", "left").join(classes, "node", "left")
             .select("k1", "k2", "k3", F.coalesce("component", "node").alias("class"), "copies",
                     F.coalesce("links", F.lit(0)).alias("others")))
    match = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in ("k1", "k2", "k3")]
    return (keyed.alias("l").join(known.alias("r"), match[0] & match[1] & match[2])
            .select("row", "class", (F.col("others") + F.col("copies") - 1).alias("links")))


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest id of its class) and ``n_links`` of every document."""
    rows = keep(docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()), "similarity")
    found = rows.select("row", "doc_id").join(similar_texts(rows), "row")
    names = found.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return found.join(names, "class").select("doc_id", "class_id", F.col("links").alias("n_links"))


def distinct_documents(docs: DataFrame, stored: bool = False) -> DataFrame:
    """One document of each similarity class, with all its columns.

    The smallest ``doc_id`` stays (a null is smallest), then the smallest text
    hash, so reruns keep the same documents on any partitioning.  ``stored``
    says that ``docs`` is read from files, which saves a copy of them.
    """
    rows = numbered(docs, "similarity", stored)
    text = F.col("document.text")
    found = similar_texts(rows.select("row", text.alias("text")))
    order = rows.select("row", F.struct("document.doc_id", F.xxhash64(text).alias("hash"), "row").alias("order"))
    first = found.join(order, "row").groupBy("class").agg(F.min("order").alias("first")).select("first.row")
    return rows.join(first, "row", "left_semi").select("document.*")
