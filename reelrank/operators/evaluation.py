"""Prediction quality: model scores for observed pairs, RMSE, the
item-average baseline and the comparison of both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.vectors import dot
from reelrank.operators.cleaning import CLEAN_RATINGS_CTE
from reelrank.operators.stats import item_stats, with_movie_columns
from reelrank.sources.model_store import FactorModel

NUM_FACTORS = 15


def score_pairs(ratings: DataFrame, model: FactorModel, k: int = NUM_FACTORS,
                also: tuple[str, ...] = (), unseen: float | None = None) -> DataFrame:
    """Model prediction x_m . t_u + item_mean for every observed pair; a
    missing factor row or mean counts as zero and no row is dropped.  With
    ``unseen``, a movie without saved factors is predicted as that value, such
    as the mean of all ratings.  ``also`` names further columns to return: of
    the ratings, of the model's movies, or the factors ``x`` and ``t``."""
    u = model.users.select("user_id", F.col("factors").alias("t"))
    m = model.movies.withColumnRenamed("factors", "x")
    own = ratings.select("user_id", "movie_id", "rating", *[c for c in also if c in ratings.columns])
    joined = with_movie_columns(own.join(u, "user_id", "left"), m)
    score = dot(F.col("x"), F.col("t"), k) + F.coalesce("item_mean", F.lit(0.0))
    if unseen is not None:
        score = F.when(F.col("x").isNull(), F.lit(unseen)).otherwise(score)
    return joined.select("user_id", "movie_id", "rating", *also, score.alias("predicted_rating"))


def rmse_of(pred: Column, actual: Column) -> Column:
    return F.sqrt(F.avg(F.pow(pred - actual, 2)))


def rmse(predictions: DataFrame, pred_col: str = "predicted_rating") -> DataFrame:
    """Row count and root mean squared error over all given rows."""
    return predictions.agg(F.count(F.lit(1)).alias("n"),
                           rmse_of(F.col(pred_col), F.col("rating")).alias("rmse"))


def baseline_predict(train: DataFrame, test: DataFrame) -> DataFrame:
    """Item-average baseline for test rows: the movie's train mean, else the
    mean of all train ratings."""
    means = item_stats(train).select("movie_id", F.col("mean_rating").alias("_m"))
    overall = train.agg(F.avg("rating")).first()[0]
    return (test.select("user_id", "movie_id", "rating")
            .transform(with_movie_columns, means)
            .select("user_id", "movie_id", "rating",
                    F.coalesce(F.col("_m"), F.lit(overall).cast("double")).alias("baseline_prediction")))


def improvement(model_rmse: Column, base_rmse: Column) -> Column:
    return F.try_divide((base_rmse - model_rmse) * 100.0, F.nullif(base_rmse, F.lit(0.0)))


def compare_models(predictions: DataFrame, pred_col: str = "predicted_rating",
                   base_col: str = "baseline_prediction") -> DataFrame:
    """Both errors, the percentage gain and whether the model is strictly better."""
    agg = predictions.agg(F.count(F.lit(1)).alias("n"),
                          rmse_of(F.col(pred_col), F.col("rating")).alias("rmse_model"),
                          rmse_of(F.col(base_col), F.col("rating")).alias("rmse_baseline"))
    return agg.select("n", "rmse_model", "rmse_baseline",
                      improvement(F.col("rmse_model"), F.col("rmse_baseline")).alias("improvement_pct"),
                      (F.col("rmse_model") < F.col("rmse_baseline")).alias("model_better"))


def compare_with_item_means(ratings: DataFrame, model: FactorModel, k: int = NUM_FACTORS) -> DataFrame:
    """Saved model against each movie's mean over the same ratings."""
    means = item_stats(ratings).select("movie_id", F.col("mean_rating").alias("baseline_prediction"))
    # One table of everything known per movie, so that the ratings are joined once.
    known = FactorModel(movies=means.join(model.movies, "movie_id", "left"), users=model.users)
    return compare_models(score_pairs(ratings, known, k, also=("baseline_prediction",)))


# Equivalent SQL (DuckDB).
_SCORED_CTE = """sp AS (
  SELECT d.user_id, d.movie_id, d.rating,
         coalesce(list_dot_product(u.factors, m.factors), 0) + coalesce(m.item_mean, 0)
           AS predicted_rating
  FROM d LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id))"""

SCORED_PAIRS_SQL = ("WITH " + CLEAN_RATINGS_CTE + ", " + _SCORED_CTE
                    + " SELECT user_id, movie_id, rating, predicted_rating FROM sp")

MODEL_RMSE_SQL = ("WITH " + CLEAN_RATINGS_CTE + ", " + _SCORED_CTE + """
SELECT count(*) AS n, sqrt(avg((predicted_rating - rating) * (predicted_rating - rating))) AS rmse
FROM sp""")

MODEL_VS_ITEM_MEANS_SQL = ("WITH " + CLEAN_RATINGS_CTE + ", " + _SCORED_CTE + """,
mu AS (SELECT movie_id, avg(rating) AS mean FROM d GROUP BY movie_id),
e AS (SELECT count(*) AS n,
             sqrt(avg((sp.predicted_rating - sp.rating) * (sp.predicted_rating - sp.rating))) AS rm,
             sqrt(avg((mu.mean - sp.rating) * (mu.mean - sp.rating))) AS rb
      FROM sp JOIN mu USING (movie_id))
SELECT n, rm AS rmse_model, rb AS rmse_baseline,
       CASE WHEN rb <> 0 THEN (rb - rm) * 100.0 / rb END AS improvement_pct,
       rm < rb AS model_better
FROM e""")

SCORE_ALL_PAIRS_SQL = "WITH " + CLEAN_RATINGS_CTE + """,
users AS (SELECT DISTINCT user_id FROM rec_requests
          WHERE user_id IS NOT NULL AND user_id IN (SELECT user_id FROM d)),
mv AS (SELECT DISTINCT movie_id FROM d)
SELECT u.user_id, mv.movie_id,
       coalesce(list_dot_product(uf.factors, mf.factors), 0) + coalesce(mf.item_mean, 0)
         AS predicted_rating
FROM users u CROSS JOIN mv
LEFT JOIN user_factors uf ON uf.user_id = u.user_id
LEFT JOIN movie_factors mf ON mf.movie_id = mv.movie_id"""
