"""Test the saved model against ratings that were made after its training.

Both tests need what was known at that moment beside what is known now, so
one aggregation of the feed yields both states of every rated pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.cleaning import valid_ratings
from reelrank.operators.evaluation import NUM_FACTORS, rmse_of, score_pairs
from reelrank.operators.ranking import global_rank
from reelrank.operators.recommend import CANDIDATE_MIN_RATINGS, DEFAULT_N, PERSONALIZED, POPULARITY
from reelrank.operators.scoring import best_movies
from reelrank.operators.stats import with_movie_columns
from reelrank.operators.subset import MIN_RATINGS_THRESHOLD
from reelrank.sources.model_store import FactorModel

# When the saved model was trained, in epoch seconds.
TRAINED_AT = 1719792000
PERIOD_SECONDS = 30 * 86400
# Lowest rating of a movie that a user liked.
LIKED = 4.0


def states_as_of(ratings: DataFrame, moment: int) -> DataFrame:
    """The interaction table with ``past_rating``, each pair's rating just before ``moment`` (null if none)."""
    before = F.when(F.col("timestamp") < moment, F.col("timestamp"))
    return (valid_ratings(ratings).select("user_id", "movie_id", "rating", "timestamp")
            .repartition("user_id", "movie_id")
            .groupBy("user_id", "movie_id", "timestamp").agg(F.max("rating").alias("rating"))
            .groupBy("user_id", "movie_id")
            .agg(F.max_by("rating", "timestamp").alias("rating"), F.max("timestamp").alias("timestamp"),
                 F.max_by("rating", before).alias("past_rating")))


def _past_movies(states: DataFrame) -> DataFrame:
    """Mean rating and rating count of every movie before the moment of ``states``."""
    return (states.where("past_rating is not null").groupBy("movie_id")
            .agg(F.avg("past_rating").alias("past_mean"), F.count(F.lit(1)).alias("num_ratings")))


def error_by_period(states: DataFrame, model: FactorModel, moment: int = TRAINED_AT,
                    seconds: int = PERIOD_SECONDS, k: int = NUM_FACTORS) -> DataFrame:
    """Errors of the model and of the movies' earlier means for each period of ratings since ``moment``.

    Movies that the model or the earlier ratings lack are predicted as the
    mean of all earlier ratings, 0 if there are none, so every rating counts.
    """
    overall = states.agg(F.coalesce(F.avg("past_rating"), F.lit(0.0))).first()[0]
    known = model.movies.join(_past_movies(states).select("movie_id", "past_mean"), "movie_id", "full_outer")
    scored = score_pairs(states.where(F.col("timestamp") >= moment), FactorModel(known, model.users), k,
                         also=("timestamp", "past_mean", "x"), unseen=overall)
    baseline = F.coalesce("past_mean", F.lit(overall))
    return (scored.groupBy(F.expr(f"(timestamp - {moment}) div {seconds}").alias("period"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("x").isNull()).alias("n_new_movie"),
                 rmse_of(F.col("predicted_rating"), F.col("rating")).alias("rmse_model"),
                 rmse_of(baseline, F.col("rating")).alias("rmse_baseline")))


def _popular_hits(past: DataFrame, relevant: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    """Relevant (user, movie) pairs among each user's ``n`` most popular movies that they had not rated.

    A movie at position p of the popularity order stands in a user's list if
    fewer than n of the movies up to p are left once those rated by the user
    are taken out.  So no list has to be built.
    """
    order = global_rank(movies, [F.desc("past_mean"), F.asc("movie_id")], "position").select("movie_id", "position")
    pairs = (past.join(relevant, "user_id", "left_semi").select("user_id", "movie_id", F.lit(1).alias("rated"))
             .union(relevant.select("user_id", "movie_id", F.lit(0))))
    placed = with_movie_columns(pairs, order).where("position is not null")
    so_far = Window.partitionBy("user_id").orderBy("position")
    return (placed.withColumn("left_out", F.sum("rated").over(so_far))
            .where((F.col("rated") == 0) & (F.col("position") - F.col("left_out") < n)).select("user_id", "movie_id"))


def top_list_quality(states: DataFrame, model: FactorModel, moment: int = TRAINED_AT, n: int = DEFAULT_N,
                     k: int = NUM_FACTORS, min_ratings: int = CANDIDATE_MIN_RATINGS,
                     threshold: int = MIN_RATINGS_THRESHOLD) -> DataFrame:
    """Precision and recall of personalised and popularity lists made at ``moment``, by what users liked since.

    Judged are users with ``threshold`` ratings before and a liked movie
    after it.  A movie that the user had rated before is no recommendation
    and counts neither way.  Two rows, also without users.
    """
    past = states.where("past_rating is not null").select("user_id", "movie_id")
    active = past.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_past")).where(F.col("n_past") >= threshold)
    relevant = (states.where((F.col("timestamp") >= moment) & (F.col("rating") >= LIKED) & F.isnull("past_rating"))
                .select("user_id", "movie_id").join(active, "user_id", "left_semi"))
    movies = _past_movies(states).where(F.col("num_ratings") >= min_ratings).select("movie_id", "past_mean")
    candidates = movies.join(model.movies, "movie_id", "left").select("movie_id", "item_mean", "factors")
    listed = best_movies(relevant.select("user_id"), model.users, candidates, past, k, n)
    hits = {PERSONALIZED: listed.select("user_id", "movie_id").join(relevant, ["user_id", "movie_id"]),
            POPULARITY: _popular_hits(past, relevant, movies, n)}
    rows = relevant.select("user_id", F.lit("relevant").alias("kind"))
    for method, found in hits.items():
        rows = rows.union(found.select("user_id", F.lit(method)))
    per_user = rows.groupBy("user_id").pivot("kind", ["relevant", *hits]).count().na.fill(0)
    means = per_user.agg(F.count(F.lit(1)).alias("n_users"),
                         *[F.avg(F.col(m) / size).alias(f"{m}_{name}") for m in hits
                           for name, size in (("precision", F.lit(n)), ("recall", F.col("relevant")))])
    return means.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("method"), "n_users", F.col(f"{m}_precision").alias("precision"),
                 F.col(f"{m}_recall").alias("recall")) for m in hits])))
