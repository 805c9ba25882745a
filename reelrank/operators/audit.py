"""Audits of recommendation lists: why movies are listed, which never are, and which requests went short."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.hashing import hash_order
from reelrank.functions.vectors import element
from reelrank.operators import recommend
from reelrank.operators.catalog import genre_names
from reelrank.operators.rating_grid import matrix
from reelrank.operators.stats import with_movie_columns
from reelrank.session import checkpoint_root
from reelrank.sources.model_store import FactorModel

LIKED_RATING = 4.0
# Listed movies of the users whose reasons one group of rows settles, and pairs of movies whose distances are held at once.
LISTED_PER_BLOCK = 1 << 15
CHUNK_PAIRS = 1 << 16
REASONS_SCHEMA = "user_id long, rank int, reason_movie_id long, reason_rating double, distance double"


def _nearest_liked(listed: pa.Table, liked: pa.Table) -> pa.Table:
    """The nearest liked movie of each user's listed movies; both tables hold the same users."""
    listed = listed.sort_by([("user_id", "ascending"), ("rank", "ascending")])
    liked = liked.sort_by([("user_id", "ascending"), ("movie_id", "ascending")])
    user, rank, movie = (listed[name].to_numpy() for name in ("user_id", "rank", "movie_id"))
    owner, other, rating = (liked[name].to_numpy() for name in ("user_id", "movie_id", "rating"))
    found = [pa.table({"user_id": user[:0], "rank": rank[:0], "reason_movie_id": other[:0], "reason_rating": rating[:0],
                       "distance": np.zeros(0)})]
    if len(user) and len(owner):
        factors, others = matrix(listed["factors"], len(user)), matrix(liked["factors"], len(owner))
        low = np.searchsorted(owner, user)
        n = np.searchsorted(owner, user, side="right") - low
        ends = np.cumsum(n)
        # Rows of one user and rank stay in one chunk.
        first = np.flatnonzero(np.concatenate([[True], (user[1:] != user[:-1]) | (rank[1:] != rank[:-1])]))
        first = first[np.flatnonzero(np.diff((ends - n)[first] // CHUNK_PAIRS, prepend=-1))]
        for start, stop in zip(first, [*first[1:], len(user)]):
            count = n[start:stop]
            a = np.repeat(np.arange(start, stop), count)
            b = np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + low[a]
            apart = movie[a] != other[b]
            a, b = a[apart], b[apart]
            squares = np.zeros(len(a))
            for j in range(factors.shape[1]):
                squares += (factors[a, j] - others[b, j]) ** 2
            distance = np.sqrt(squares)
            order = np.lexsort((other[b], distance, rank[a], user[a]))
            a, b, distance = a[order], b[order], distance[order]
            best = np.concatenate([[True], (user[a[1:]] != user[a[:-1]]) | (rank[a[1:]] != rank[a[:-1]])])[:len(a)]
            a, b = a[best], b[best]
            found.append(pa.table({"user_id": user[a], "rank": rank[a], "reason_movie_id": other[b],
                                   "reason_rating": rating[b], "distance": distance[best]}))
    return pa.concat_tables(found)


def explain_lists(lists: DataFrame, ratings: DataFrame, movies: DataFrame, model: FactorModel,
                  k: int = recommend.NUM_FACTORS, liked_rating: float = LIKED_RATING) -> DataFrame:
    """Each row of ``lists`` (user_id, rank, movie_id, title) with the user's liked movie that is nearest to it.

    Liked movies are those the user rated ``liked_rating`` or more that have a
    title and saved factors; equally near ones go by id.  The reason is null
    where the user has none or the listed movie has no saved factors.

    Users are dealt into blocks.  One task compares the listed with the liked
    movies of a block's users, so their pairs are neither joined nor sorted as rows.
    """
    titles = movies.select("movie_id", "title")
    whole = F.array(*[element(F.col("factors"), j) for j in range(k)]).alias("factors")
    factors = model.movies.where("factors is not null").select("movie_id", whole)
    known = factors.join(titles, "movie_id", "left_semi").withColumnRenamed("factors", "liked_factors")
    blocks = max(1, math.ceil(lists.count() / LISTED_PER_BLOCK))
    block = F.pmod(hash_order(F.col("user_id")), F.lit(blocks)).alias("block")
    liked = (with_movie_columns(ratings.where(F.col("rating") >= liked_rating).select("user_id", "movie_id", "rating"), known)
             .where("liked_factors is not null")
             .select(block, "user_id", "movie_id", "rating", F.col("liked_factors").alias("factors")))
    listed = lists.join(factors, "movie_id").select(block, "user_id", "rank", "movie_id", "factors")
    # New column names keep the two sides apart, as both hold saved factors.
    reasons = (listed.groupBy("block").cogroup(liked.withColumnRenamed("block", "b").groupBy("b"))
               .applyInArrow(lambda a, b: _nearest_liked(a, b), REASONS_SCHEMA))
    reason_titles = titles.select(F.col("movie_id").alias("reason_movie_id"), F.col("title").alias("reason_title"))
    return (lists.select("user_id", "rank", "movie_id", "title").join(reasons, ["user_id", "rank"], "left")
            .join(reason_titles, "reason_movie_id", "left")
            .select("user_id", "rank", "movie_id", "title", "reason_movie_id", "reason_title",
                    "reason_rating", "distance"))


def exposure(lists: DataFrame, ratings: DataFrame, movies: DataFrame, model: FactorModel,
             threshold: int = recommend.MIN_RATINGS_THRESHOLD,
             min_ratings: int = recommend.CANDIDATE_MIN_RATINGS) -> DataFrame:
    """How many users were shown each catalogue movie, and how many could have been.

    A movie with ``min_ratings`` ratings or more can be shown to every user who
    has ``threshold`` ratings and has not rated it.
    """
    active = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= threshold).select("user_id")
    checkpoint_root(ratings.sparkSession)
    active = active.checkpoint(eager=True)
    n_active = active.count()
    rated = (ratings.select("user_id", "movie_id").join(active.withColumn("is_active", F.lit(1)), "user_id", "left")
             .groupBy("movie_id").agg(F.count(F.lit(1)).alias("num_ratings"), F.count("is_active").alias("by_active")))
    shown = lists.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_lists"))
    saved = model.movies.select("movie_id", F.lit(True).alias("in_model"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return (movies.select("movie_id", "title").join(rated, "movie_id", "left").join(saved, "movie_id", "left")
            .join(shown, "movie_id", "left")
            .select("movie_id", "title", count("num_ratings").alias("num_ratings"),
                    F.coalesce("in_model", F.lit(False)).alias("in_model"),
                    F.when(F.col("num_ratings") >= min_ratings, F.lit(n_active) - F.col("by_active"))
                    .otherwise(F.lit(0)).cast("long").alias("n_eligible"),
                    count("n_lists").alias("n_lists")))


def unfilled_requests(requests: DataFrame, ratings: DataFrame, movies: DataFrame, model: FactorModel,
                      k: int = recommend.NUM_FACTORS) -> DataFrame:
    """Requests whose list is shorter than they asked for, with what explains it.

    ``n_untitled`` movies were ranked but are missing from the catalogue.
    ``unknown_genres`` are the selected genres that no movie has (null unless
    the request was routed by genre).  The rest is a lack of candidates.
    """
    checkpoint_root(ratings.sparkSession)
    routed = recommend.route_requests(requests, ratings).checkpoint(eager=True)
    ranked = recommend.ranked_answers(routed, ratings, movies, model, recommend.list_depth(requests), k)
    titled = movies.select("movie_id", F.lit(1).alias("titled"))
    found = (ranked.select("request_id", "movie_id").join(titled, "movie_id", "left").groupBy("request_id")
             .agg(F.count("titled").alias("n_listed"), F.count(F.lit(1)).alias("n_ranked")))
    unknown = (routed.where(F.col("method") == recommend.GENRE).select("request_id", F.explode("genre_set").alias("genre"))
               .join(genre_names(movies), "genre", "left_anti").groupBy("request_id")
               .agg(F.array_sort(F.collect_set("genre")).alias("unknown")))
    listed = F.coalesce("n_listed", F.lit(0)).cast("int")
    return (routed.join(found, "request_id", "left").where(listed < F.col("n")).join(unknown, "request_id", "left")
            .select("request_id", "method", F.col("n").alias("n_asked"), listed.alias("n_listed"),
                    F.coalesce(F.col("n_ranked") - F.col("n_listed"), F.lit(0)).cast("int").alias("n_untitled"),
                    F.when(F.col("method") == recommend.GENRE, F.coalesce("unknown", F.array().cast("array<string>")))
                    .alias("unknown_genres")))
