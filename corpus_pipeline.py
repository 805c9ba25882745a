"""From crawled documents to shuffled training shards, stage by stage.

Each stage takes the documents that the one before it kept, written as
Parquet, and returns its own.  ``run`` applies all of them.  As the documents
lie in files, stages refer to rows by file and place and write no copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm import decontamination, mixing, quality, sharding, similarity
from reelrank.llm.frames import keep, read


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy."""
    return quality.passing_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return similarity.distinct_documents(docs, stored=True)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.clean_documents(docs, read(spark, sf_dir, "benchmark"))


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source as often as its weight asks for."""
    return mixing.mixed_documents(docs, stored=True)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents to shards of equal size in random order."""
    return sharding.shard_documents(docs, stored=True)


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("mixing sources to target weights", source_weights),
    ("sharding", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), "pipeline")
    return docs
