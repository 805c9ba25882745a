"""Streaming ingest of the ratings feed into a pair-keyed table.

Each micro-batch of usable rows is merged into the buckets it touches:
per (user_id, movie_id) the row with the greatest timestamp stays, then the
greatest rating.  Merging the same rows again changes nothing, so arrival
order, late rows, repeats and replayed batches do not matter, and the source
progress in the checkpoint lets a stopped run go on.  Unusable rows are
appended to a quarantine.  Movie statistics, the popularity list and sparse
users are views of the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelrank import schemas
from reelrank.operators import cleaning, recommend, stats, subset
from reelrank.sources import buckets


@dataclass
class IngestPaths:
    """Folders of one ingest: bucketed table, quarantine and the two checkpoints."""

    root: str

    @property
    def table(self) -> str:
        return f"{self.root.rstrip('/')}/table"

    @property
    def quarantine(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"


def ratings_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ratings feed as a stream of Parquet files, oldest file first."""
    reader = spark.readStream.schema(schemas.RATINGS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run_ingest(spark: SparkSession, source: str, paths: IngestPaths,
               max_files_per_trigger: int | None = None, n_buckets: int = buckets.BUCKETS) -> None:
    """Process every file available in ``source`` and stop (restartable).

    ``n_buckets`` is for a table that this run creates.
    """
    feed = ratings_stream(spark, source, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        buckets.merge_batch(spark, paths.table, batch, n_buckets)

    bad = feed.select(*cleaning.RATING_COLUMNS, cleaning.invalid_reason().alias("reason")).where(
        F.col("reason").isNotNull())
    queries = [
        feed.writeStream.foreachBatch(merge).option("checkpointLocation", paths.checkpoint("table"))
        .trigger(availableNow=True).start(),
        bad.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint("quarantine"))
        .trigger(availableNow=True).start(paths.quarantine),
    ]
    for q in queries:
        q.awaitTermination()


def read_table(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The pair-keyed table: the latest valid rating of every pair."""
    return buckets.read_buckets(spark, paths.table)


def read_quarantine(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    schema = StructType(schemas.RATINGS.fields + [StructField("reason", StringType())])
    return spark.read.schema(schema).parquet(paths.quarantine)


def item_stats_view(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Per-movie mean and count over the current table (re-rates replace)."""
    return stats.item_stats(read_table(spark, paths))


def popularity_view(spark: SparkSession, paths: IngestPaths, movies: DataFrame,
                    n: int = recommend.DEFAULT_N,
                    min_ratings: int = recommend.POPULARITY_MIN_RATINGS) -> DataFrame:
    return recommend.popularity_recommend(read_table(spark, paths), movies, n, min_ratings)


def sparse_users_view(spark: SparkSession, paths: IngestPaths,
                      threshold: int = subset.MIN_RATINGS_THRESHOLD) -> DataFrame:
    return subset.sparse_users(read_table(spark, paths), threshold)
