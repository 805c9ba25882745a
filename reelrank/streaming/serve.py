"""Streaming answers to recommendation requests.

Requests are read as a stream; a stateful de-duplication on request_id
drops retried requests across micro-batches, and each micro-batch is routed
and answered against static tables (clean ratings, catalogue, saved model).
Each batch has a folder that takes the answers of one finished attempt, so a
restart neither loses nor repeats answers, nor mixes those of two attempts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank import schemas
from reelrank.operators import recommend, stats
from reelrank.session import checkpoint_root
from reelrank.sources.model_store import FactorModel
from reelrank.sources.versioned import complete_folders, write_once

ANSWERS = ("request_id long, user_id long, method string, genres_used array<string>, rank int, "
           "movie_id long, title string, predicted_rating double")


def requests_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.REC_REQUESTS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def serve_requests(spark: SparkSession, source: str, out_dir: str, ratings: DataFrame,
                   movies: DataFrame, model: FactorModel,
                   max_files_per_trigger: int | None = None) -> None:
    """Answer every request available in ``source`` and stop (restartable)."""
    checkpoint_root(spark)
    per_movie = stats.item_stats(ratings).checkpoint()

    def answer(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint()
        rows = recommend.answer_requests(recommend.route_requests(batch, ratings), ratings, movies, model,
                                         recommend.list_depth(batch), stats=per_movie)
        write_once(rows, f"{out_dir.rstrip('/')}/answers/batch={batch_id}")

    stream = requests_stream(spark, source, max_files_per_trigger).dropDuplicates(["request_id"])
    (stream.writeStream.foreachBatch(answer)
     .option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def read_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """The answers of all finished batches, one row per request and rank."""
    batches = complete_folders(spark, f"{out_dir.rstrip('/')}/answers/batch=*/attempt=*")
    return spark.read.schema(ANSWERS).parquet(*batches) if batches else spark.createDataFrame([], ANSWERS)
