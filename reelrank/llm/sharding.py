"""Uniform random shuffle into shards of exact sizes with one exchange of the documents.

The number of rows that each input partition sends to each shard follows a
multivariate hypergeometric law.  Drawing that communication matrix first
lets every partition permute its own rows, send them once, and leaves each
shard with exactly its share; a second permutation inside the shards makes
the order uniform as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelrank.llm.frames import ROW_BITS, free_name, numbered, utf8_size

SHARDS = 40
BIN_ROWS = 250_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows, taken from ``good + bad`` without replacement, are good.

    Inverts the distribution around its mode, so populations of any size work.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    total = good + bad
    mode = min(max((draws + 1) * (good + 1) // (total + 2), low), high)
    spread = math.sqrt(draws * (good / total) * (bad / total) * (total - draws) / max(1, total - 1))
    reach = int(12 * spread) + 30
    k = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=np.float64)
    ratio = np.log(good - k[:-1]) + np.log(draws - k[:-1]) - np.log(k[1:]) - np.log(bad - draws + k[1:])
    weight = np.concatenate([[0.0], np.cumsum(ratio)])
    chance = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(chance, rng.random() * chance[-1], side="right")])


def partition_sends(part: int, bounds: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Row ``part`` of the communication matrix: how many rows it sends to each shard.

    ``bounds`` holds the cumulated partition sizes.  The rows of each shard are
    split between the two halves of the partitions, then within the half that
    holds ``part``, and so on.  Each split has its own seed, so all tasks agree
    on one matrix and none has to hold it.
    """
    total = int(bounds[-1])
    room = np.array([total // shards + (s < total % shards) for s in range(shards)])
    low, high = 0, len(bounds) - 1
    while high - low > 1:
        middle = (low + high) // 2
        draws, open_rows = int(bounds[middle] - bounds[low]), int(room.sum())
        rng = np.random.default_rng([seed, low, high])
        first = np.zeros_like(room)
        for s, rows in enumerate(room.tolist()):
            open_rows -= rows
            first[s] = hypergeometric(rng, rows, open_rows, draws)
            draws -= int(first[s])
        low, high, room = (low, middle, first) if part < middle else (middle, high, room - first)
    return room


def _deal(part: int, bounds: np.ndarray, shards: int, bins: int, seed: int) -> tuple[np.ndarray, ...]:
    """Shard, bin and sort key of every row of a partition, in its row order."""
    rng = np.random.default_rng([seed, part])
    shard = np.repeat(np.arange(shards, dtype=np.int32), partition_sends(part, bounds, shards, seed))
    rng.shuffle(shard)
    return (shard, rng.integers(0, bins, len(shard), dtype=np.int32), rng.integers(0, 2**62, len(shard)))


def shard_documents(docs: DataFrame, shards: int = SHARDS, seed: int = 42,
                    bin_rows: int = BIN_ROWS, stored: bool = False) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the gapless place in the shard.

    Every row gets one place, repeated rows and rows full of nulls too; an
    empty table stays empty.  If ``docs`` has a column of either name, the new
    one gets an underscore.  Each shard is dealt to bins of about ``bin_rows``
    rows, so no task holds a whole shard.  ``stored`` says that ``docs`` is read
    from files, which saves a copy of them.
    """
    spark = docs.sparkSession
    shard, slot = (free_name(docs, name) for name in ("shard", "slot"))
    placed = numbered(docs, "sharding", stored).withColumnRenamed("row", "place")
    counts = (placed.groupBy(F.shiftright("place", ROW_BITS).alias("part"))
              .agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect())
    parts = np.array([r["part"] for r in counts], dtype=np.int64)
    bounds = np.concatenate([[0], np.cumsum([r["n"] for r in counts], dtype=np.int64)]).astype(np.int64)
    bins = max(8, math.ceil(int(bounds[-1]) / shards / bin_rows))

    # The bin sizes follow from the draws alone; no document is read for them.
    def bin_sizes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in frame["id"]:
                to, bin_, _ = _deal(int(part), bounds, shards, bins, seed)
                n = np.bincount(to.astype(np.int64) * bins + bin_, minlength=shards * bins)
                yield pd.DataFrame({"_shard": np.repeat(np.arange(shards), bins),
                                    "_bin": np.tile(np.arange(bins), shards), "_n": n})

    before = Window.partitionBy("_shard").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = (spark.range(len(parts)).mapInPandas(bin_sizes, "_shard int, _bin int, _n long")
              .groupBy("_shard", "_bin").agg(F.sum("_n").alias("_n"))
              .select("_shard", "_bin", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))

    schema = T.StructType([*placed.schema, T.StructField("_shard", T.IntegerType()),
                           T.StructField("_bin", T.IntegerType()), T.StructField("_order", T.LongType())])
    arrow = to_arrow_schema(schema)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, dealt = -1, ()
        for batch in batches:
            at = batch.column("place").to_numpy()
            new = np.zeros((3, len(at)), dtype=np.int64)
            for part in np.unique(at >> ROW_BITS):
                if part != held:
                    held, dealt = part, _deal(int(np.searchsorted(parts, part)), bounds, shards, bins, seed)
                mine = at >> ROW_BITS == part
                row = at[mine] & ((1 << ROW_BITS) - 1)
                new[:, mine] = [column[row] for column in dealt]
            columns = [*batch.columns, *(pa.array(column) for column in new)]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    inside = Window.partitionBy("_shard", "_bin").orderBy("_order", "place")
    ranked = placed.mapInArrow(deal, schema).withColumn("_rank", F.row_number().over(inside) - 1)
    # One row per bin, a few hundred thousand at most.
    return (ranked.join(F.broadcast(starts), ["_shard", "_bin"])
            .select("document.*", F.col("_shard").alias(shard),
                    (F.col("_start") + F.col("_rank")).alias(slot)))


def shard_sizes(docs: DataFrame) -> DataFrame:
    """Where every document goes among 40 shards whose row counts differ by one at most."""
    shard, slot = (free_name(docs, name) for name in ("shard", "slot"))
    return shard_documents(docs).select(
        "doc_id", (utf8_size("text") + 16).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        F.col(shard).alias("shard"), F.col(slot).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
