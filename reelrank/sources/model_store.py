"""Save and load a factor model as id-keyed Parquet tables.

A model is three tables under one folder: ``item_means`` (movie_id,
item_mean), ``movie_factors`` (movie_id, factors) and ``user_factors``
(user_id, factors).  Arrays keep their order and doubles are stored bit for
bit, so a load returns exactly what was saved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import schemas


@dataclass
class FactorModel:
    """Movie table (movie_id, item_mean, factors) and user table (user_id, factors)."""

    movies: DataFrame
    users: DataFrame


def save_model(model: FactorModel, path: str) -> None:
    base = path.rstrip("/")
    model.movies.select("movie_id", "item_mean").write.mode("errorifexists").parquet(
        f"{base}/item_means")
    model.movies.select("movie_id", "factors").write.mode("errorifexists").parquet(
        f"{base}/movie_factors")
    model.users.select("user_id", "factors").write.mode("errorifexists").parquet(
        f"{base}/user_factors")


def load_model(spark: SparkSession, path: str) -> FactorModel:
    base = path.rstrip("/")
    means = spark.read.parquet(f"{base}/item_means")
    mfac = spark.read.parquet(f"{base}/movie_factors")
    movies = mfac.join(means, "movie_id", "full_outer").select(
        "movie_id", "item_mean", "factors")
    users = spark.read.parquet(f"{base}/user_factors").select("user_id", "factors")
    return FactorModel(movies=movies, users=users)


def model_rows(model: FactorModel) -> DataFrame:
    """Both sides of a model as one (side, id, item_mean, factors) table."""
    movies = model.movies.select(F.lit("movie").alias("side"), F.col("movie_id").alias("id"),
                                 "item_mean", "factors")
    users = model.users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"),
                               F.lit(None).cast("double").alias("item_mean"), "factors")
    return movies.unionByName(users)


def model_from_tables(movie_factors: DataFrame, user_factors: DataFrame) -> FactorModel:
    m = movie_factors.select([F.col(f.name).cast(f.dataType) for f in schemas.MOVIE_FACTORS.fields])
    u = user_factors.select([F.col(f.name).cast(f.dataType) for f in schemas.USER_FACTORS.fields])
    return FactorModel(movies=m, users=u)


# Equivalent SQL (DuckDB): both sides of the saved model as one table.
SAVED_MODEL_ROWS_SQL = """
SELECT 'movie' AS side, movie_id AS id, item_mean, factors FROM movie_factors
UNION ALL
SELECT 'user', user_id, NULL::DOUBLE, factors FROM user_factors"""
