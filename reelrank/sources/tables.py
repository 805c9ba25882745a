"""Read the recommender's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_source(root: str, name: str) -> str:
    """A streaming file-source path for table ``name``.

    The file source needs a directory or a glob; the one-character class
    makes the path a glob that matches exactly the table's file or folder.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` and cast it to its declared schema.

    Columns are selected and cast by name, so extra columns are pruned at the
    scan and a file written with narrower integer types still reads as the
    declared types.
    """
    schema = schemas.TABLES[name]
    df = spark.read.parquet(table_path(root, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movie_ratings")


def movies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movies")


def movie_factors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movie_factors")


def user_factors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_factors")


def poster_hits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "poster_hits")


def rec_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rec_requests")


def name_tokens(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "name_tokens")
