"""The whole corpus pipeline, and what its schedule decides."""

import collections
import os

from pyspark.sql import functions as F

import corpus_pipeline
from reelrank.llm import decontamination, frames, mixing, quality, sharding


def test_pipeline_keeps_clean_documents_in_even_shards(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    docs = frames.read(spark, root, "documents")
    got = corpus_pipeline.run(spark, root)
    assert got.columns == docs.columns + ["shard", "slot"]
    rows = got.collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == min(sharding.SHARDS, len(rows)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    kept = {r.doc_id for r in rows}
    passing = {r.doc_id for r in quality.passing_documents(docs).collect()}
    leaking = {r.doc_id for r in decontamination.leaked_passages(docs, frames.read(spark, root, "benchmark")).collect()}
    assert kept <= passing - leaking and len(kept) > 0.4 * len(passing - leaking)
    texts = {r.doc_id: r.text for r in rows}
    assert len(set(texts.values())) == len(texts)


def test_rows_of_files_have_stable_numbers(spark, scratch):
    df = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("x").alias("row"), F.lit("y").alias("file"))
    df.repartition(7).write.parquet(scratch + "/docs")
    stored = spark.read.parquet(scratch + "/docs")
    first = {r.row: r.document for r in frames.numbered(stored, "test", stored=True).collect()}
    again = {r.row: r.document for r in frames.numbered(stored, "test", stored=True).repartition(3).collect()}
    assert first == again and len(first) == 1000
    parts = collections.Counter(row >> frames.ROW_BITS for row in first)
    assert sorted(parts) == list(range(7))
    assert {d.doc_id for d in first.values()} == set(range(1000))


def test_the_schedule_spreads_every_source_over_the_mix(spark):
    # Made-up documents of three sources, each large enough for many slots.
    rows = [(i, "word " * 2000, "abc"[i % 3]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    slots = collections.defaultdict(set)
    for r in mixing.taken_words(docs).join(docs, "doc_id").where("taken > 0").collect():
        slots[r.source].add(r.first_slot)
    assert set(slots) == {"a", "b", "c"} and all(len(s) > 5 for s in slots.values())
    # Sources take turns: each begins at once, and no slot serves two of them.
    assert max(min(s) for s in slots.values()) < 10
    assert sum(map(len, slots.values())) == len(set.union(*slots.values()))
