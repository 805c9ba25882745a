"""Corpus jobs over a folder of tables, each a function of (spark, table folder)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (clusters, decontamination, language, licenses, mixing, passages, quality, repeats, sharding,
                          similarity, tokens, urls)
from reelrank.llm.frames import read

# Longest text, in tokens, that fits one training sequence.
TOKEN_LIMIT = 2048


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path and verdict of every crawled page's address."""
    judged = urls.judge_urls(read(spark, root, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "pattern")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in a uniform shuffle to 40 shards."""
    return sharding.shard_sizes(read(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the weighted mix takes of every document."""
    return mixing.taken_words(read(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the item and its place."""
    return decontamination.leaked_passages(read(spark, root, "documents"), read(spark, root, "benchmark"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and verdict of the current quality policy for every document."""
    ledger = quality.quality_ledger(read(spark, root, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         quality.fails("base").alias("base_failed"), (~quality.fails("v1")).alias("kept"),
                         "failed_rules")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of the labelled ones."""
    return language.predicted_languages(read(spark, root, "documents"))


def similarity_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of similar documents of every document."""
    return similarity.similar_documents(read(spark, root, "documents"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier."""
    left = repeats.remove_repeats(read(spark, root, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 30 words or more that repeat one of an earlier document."""
    return passages.repeated_passages(read(spark, root, "documents"), stored=True)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in the documents, with the bytes they take."""
    return licenses.find_licenses(read(spark, root, "documents"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every usable embedding, with its distance and the sums of squared distances."""
    found = clusters.cluster_vectors(read(spark, root, "embeddings"))
    inertia = {row.cluster: row.total
               for row in found.members.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    # One entry for each centroid, whose number is a parameter.
    per_cluster = lambda values, kind: F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>")[F.col("cluster")]
    return found.members.select(
        "vec_id", "cluster", "distance",
        per_cluster([inertia.get(c, 0) for c in range(len(digests))], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), per_cluster(digests, "string").alias("centroid_sha256"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one training sequence.

    The environment variable TOKENIZER_DIR names the folder of the tokenizer's file.
    """
    counted = tokens.count_tokens(read(spark, root, "documents"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
