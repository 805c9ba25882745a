"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of equally many words.  Slot k belongs to the
source whose share of the cumulated targets holds the golden-ratio point
frac(k * phi), so every stretch of the mix is close to the target weights.
The r-th slot of a source takes the r-th block of its shuffled words, and
starts again after the last one where the source is repeated.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.frames import keep, numbered

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MOST_REPEATS = 2.0
BLOCK_WORDS = 10_000
GOLDEN = (math.sqrt(5) - 1) / 2
CHUNK_SLOTS = 1 << 16


def capped_targets(sizes: list[int], weights: list[float], total: float, repeats: float) -> list[float]:
    """Share ``total`` by weight, none above ``repeats`` times its size; the excess is shared again."""
    caps = [repeats * size for size in sizes]
    targets, open_ = [0.0] * len(sizes), {i for i, size in enumerate(sizes) if size > 0}
    left = min(total, sum(caps))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= caps[i]}
        if not full:
            for i in open_:
                targets[i] = weights[i] * unit
            break
        for i in full:
            targets[i] = caps[i]
        left -= sum(caps[i] for i in full)
        open_ -= full
    return targets


def source_targets(docs: DataFrame, source: str, size: str, weights: tuple[float, ...] = WEIGHTS,
                   share: float = MIX_SHARE, repeats: float = MOST_REPEATS) -> list[tuple]:
    """(source, words, target) of each source in code-point order, null last.

    One row per source reaches the driver.
    """
    rows = docs.groupBy(F.col(source).alias("s")).agg(F.sum(size).alias("n")).collect()
    rows.sort(key=lambda r: (r["s"] is None, r["s"] or ""))
    sizes = [int(r["n"] or 0) for r in rows]
    each = [weights[i % len(weights)] for i in range(len(rows))]
    return list(zip([r["s"] for r in rows], sizes, capped_targets(sizes, each, share * sum(sizes), repeats)))


def schedule(spark: SparkSession, blocks: list[int]) -> DataFrame:
    """Slots of the mix: ``slot``, ``_number`` of the source and ``_block``, its rank in the source.

    ``blocks`` says how many slots each source gets.  The golden-ratio
    sequence visits an interval of length w at least once in 2 / w steps, so
    two passes over the expected slots give every source all that it needs;
    what it does not need is dropped.
    """
    total = sum(blocks)
    # Sources are few, so the edges of their intervals travel as one array literal.
    edges = F.array(*[F.lit(float(e)) for e in np.cumsum(blocks) / max(total, 1)]) if total else F.array(F.lit(1.0))
    point = F.col("slot") * F.lit(GOLDEN) % 1.0
    slots = (spark.range(2 * total + 2 if total else 0).withColumnRenamed("id", "slot")
             .withColumn("_number", F.least(F.size(F.filter(edges, lambda e: e <= point)),
                                            F.lit(max(len(blocks) - 1, 0))))
             .withColumn("_chunk", F.floor(F.col("slot") / CHUNK_SLOTS)))
    # Ranks are counted per chunk of slots and shifted by the counts of earlier chunks.
    before = Window.partitionBy("_number").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (slots.groupBy("_number", "_chunk").agg(F.count(F.lit(1)).alias("_n"))
              .select("_number", "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("_number", "_chunk").orderBy("slot")
    return (slots.withColumn("_rank", F.row_number().over(inside) - 1)
            .join(chunks, ["_number", "_chunk"])
            .select("slot", "_number", (F.col("_before") + F.col("_rank")).alias("_block")))


def mix_pieces(sized: DataFrame, targets: list[tuple], seed: int = 42,
               block: int = BLOCK_WORDS) -> DataFrame:
    """What each slot of the mix takes: ``slot``, ``_row``, ``pass``, ``first_word``, ``words``.

    ``sized`` has a unique ``_row``, ``source`` and ``size`` per document, and
    ``_key``, a hash of its content that decides its place in the shuffled source.
    """
    spark = sized.sparkSession
    goals = [round(target) for _, _, target in targets]
    numbers = spark.createDataFrame(
        [(s, i, n, g) for i, ((s, n, _), g) in enumerate(zip(targets, goals))],
        T.StructType([T.StructField("_name", sized.schema["source"].dataType), T.StructField("_number", T.IntegerType()),
                      T.StructField("_length", T.LongType()), T.StructField("_goal", T.LongType())]))
    rows = sum(n for _, n, _ in targets)
    buckets = max(256, rows // 10**9)
    order = F.xxhash64(F.lit(seed), "_key")
    # Word positions in the shuffled source: summed per bucket of documents, then within it.
    placed = (sized.where("size > 0")
              .join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("_name")))
              .select("_row", "size", "_number", "_length", "_goal", order.alias("_order"),
                      F.pmod(order, F.lit(buckets)).alias("_bucket")))
    before = Window.partitionBy("_number").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_number", "_bucket").agg(F.sum("size").alias("_n"))
              .select("_number", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    inside = (Window.partitionBy("_number", "_bucket").orderBy("_order", "_row")
              .rowsBetween(Window.unboundedPreceding, -1))
    pieces = (placed.withColumn("_inner", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(starts, ["_number", "_bucket"])
              .withColumn("pass", F.explode(F.expr("sequence(0, greatest(0, (_goal - 1) div _length))")))
              .withColumn("_from", F.col("_start") + F.col("_inner") + F.col("pass") * F.col("_length"))
              .withColumn("_to", F.least(F.col("_from") + F.col("size"), F.col("_goal")))
              .where("_to > _from")
              .withColumn("_block", F.explode(F.expr(f"sequence(_from div {block}, (_to - 1) div {block})"))))
    slots = schedule(spark, [-(-goal // block) for goal in goals])
    begin = F.greatest("_from", F.col("_block") * block)
    return (pieces.join(slots, ["_number", "_block"])
            .select("slot", "_row", "pass", (begin - F.col("_from")).alias("first_word"),
                    (F.least("_to", (F.col("_block") + 1) * block) - begin).alias("words")))


def _sized(docs: DataFrame) -> DataFrame:
    """Size and source of every row, written with the row number that later steps refer to."""
    return keep(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                            .cast("long").alias("size"), F.xxhash64("doc_id", "text").alias("_key"))
                .withColumn("_row", F.monotonically_increasing_id()), "mixing")


def taken_words(docs: DataFrame) -> DataFrame:
    """How many words the mix takes of every document, repeats counted, and from which slot on.

    A document without words has size 0 and is never taken, so its ``first_slot`` is null.  Repeated rows are
    separate documents.  A null source is a source of its own.
    """
    sized = _sized(docs)
    targets = source_targets(sized, "source", "size")
    names = docs.sparkSession.createDataFrame(
        targets, T.StructType([T.StructField("_name", sized.schema["source"].dataType),
                               T.StructField("source_size", T.LongType()), T.StructField("target", T.DoubleType())]))
    taken = mix_pieces(sized, targets).groupBy("_row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return (sized.join(taken, "_row", "left")
            .join(F.broadcast(names), F.col("source").eqNullSafe(F.col("_name")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
                    "first_slot"))


def mixed_documents(docs: DataFrame, stored: bool = False) -> DataFrame:
    """The documents of the mix with all their columns, one row for each time one is taken.

    Documents stay whole: one that is cut by the end of its source's target is
    in if half of its words are.  ``stored`` says that ``docs`` is read from
    files, which saves a copy of them.
    """
    rows = numbered(docs, "mixing", stored).withColumnRenamed("row", "_row")
    text = F.col("document.text")
    sized = rows.select("_row", F.col("document.source").alias("source"),
                            F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                            F.xxhash64("document.doc_id", text).alias("_key"))
    pieces = mix_pieces(sized, source_targets(sized, "source", "size"))
    times = (pieces.groupBy("_row", "pass").agg(F.sum("words").alias("words"))
             .join(sized.select("_row", "size"), "_row").where("2 * words >= size")
             .groupBy("_row").agg(F.count(F.lit(1)).cast("int").alias("copies")))
    return (rows.join(times, "_row")
            .select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("document.*"))
