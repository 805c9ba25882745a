"""Profiles and per-key statistics of ratings tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.cleaning import CLEAN_RATINGS_CTE
from reelrank.operators.subset import ACTIVE_SUBSET_CTE

# Tasks that share the ratings of one movie in a join.
MOVIE_PARTS = 16


def item_stats(ratings: DataFrame) -> DataFrame:
    """Mean rating and rating count per movie (partial then final aggregation)."""
    return ratings.groupBy("movie_id").agg(
        F.avg("rating").alias("mean_rating"),
        F.count(F.lit(1)).alias("num_ratings"))


def with_movie_columns(ratings: DataFrame, per_movie: DataFrame) -> DataFrame:
    """``ratings`` with the columns of ``per_movie`` (one row per movie), null for movies without a row.

    The ratings of a movie are dealt over ``MOVIE_PARTS`` tasks, so a movie
    that holds a large share of all ratings does not slow the join.
    """
    part = F.pmod(F.xxhash64("user_id"), F.lit(MOVIE_PARTS)).cast("int")
    copies = per_movie.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(MOVIE_PARTS - 1))))
    return ratings.withColumn("_part", part).join(copies, ["movie_id", "_part"], "left").drop("_part")


def user_activity(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating count of each user in ``users`` (distinct, non-null), 0 if none."""
    wanted = users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    counts = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return (wanted.join(counts, "user_id", "left")
            .select("user_id", F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings")))


def per_user_stats(ratings: DataFrame) -> DataFrame:
    """Rating count, mean rating and latest rating time of every user."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"),
        F.max("timestamp").alias("last_timestamp"))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Count of ratings per distinct value, ascending."""
    return (ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("rating"))


def counts(ratings: DataFrame) -> DataFrame:
    """Rows, distinct non-null users and distinct non-null movies."""
    return ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"))


def with_sparsity(profile: DataFrame) -> DataFrame:
    """Add sparsity 1 - ratings / (users x movies) and the dense matrix size
    in MB (8 bytes a cell); both null when the matrix is empty."""
    cells = F.col("n_users").cast("double") * F.col("n_movies").cast("double")
    return profile.select(
        "n_ratings", "n_users", "n_movies",
        (F.lit(1.0) - F.try_divide(F.col("n_ratings").cast("double"), F.nullif(cells, F.lit(0.0))))
        .alias("sparsity"),
        F.when(cells > 0, cells * 8.0 / 1e6).alias("dense_mb"))


def sparsity(ratings: DataFrame) -> DataFrame:
    return with_sparsity(counts(ratings))


def dataset_profile(raw: DataFrame, subset: DataFrame) -> DataFrame:
    """Counts of the raw feed and of a subset, one row per stage."""
    return (counts(raw).select(F.lit("raw").alias("stage"), "*")
            .unionByName(counts(subset).select(F.lit("subset").alias("stage"), "*")))


def approx_dataset_profile(raw: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact row count with HyperLogLog++ estimates of distinct users and
    movies (relative standard deviation ``rsd``); nulls are not counted."""
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
        F.approx_count_distinct("movie_id", rsd).cast("double").alias("approx_movies"))


def approx_most_rated(raw: DataFrame, n: int = 10, max_items_tracked: int = 100000) -> DataFrame:
    """Approximate top-n movies by row count with a frequent-items sketch.

    Each task summarises its rows in a bounded sketch and the sketches are
    merged, so no exact count per movie is kept.
    """
    top = raw.where(F.col("movie_id").isNotNull()).agg(
        F.expr(f"approx_top_k(movie_id, {int(n)}, {int(max_items_tracked)})").alias("top"))
    hits = top.select(F.posexplode("top").alias("pos", "hit"))
    ranked = hits.select(
        F.col("hit.item").cast("bigint").alias("movie_id"),
        F.col("hit.count").cast("double").alias("approx_num_ratings"))
    order = Window.orderBy(F.desc("approx_num_ratings"), F.asc("movie_id"))
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"),
                         "movie_id", "approx_num_ratings")


# Equivalent SQL (DuckDB).
_D = "WITH " + CLEAN_RATINGS_CTE

ITEM_STATS_SQL = _D + """
SELECT movie_id, avg(rating) AS mean_rating, count(*) AS num_ratings FROM d GROUP BY movie_id"""

USER_ACTIVITY_SQL = _D + """,
u AS (SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL),
c AS (SELECT user_id, count(*) AS n FROM d GROUP BY user_id)
SELECT u.user_id, coalesce(c.n, 0)::BIGINT AS n_ratings FROM u LEFT JOIN c USING (user_id)"""

PER_USER_STATS_SQL = _D + """
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating, max(timestamp) AS last_timestamp
FROM d GROUP BY user_id"""

RATING_HISTOGRAM_SQL = _D + """
SELECT rating, count(*) AS n FROM d GROUP BY rating"""


def _sparsity_of(table: str, empty_mb: str = "NULL") -> str:
    return f"""
SELECT n_ratings, n_users, n_movies,
       CASE WHEN n_users * n_movies > 0
            THEN 1 - n_ratings::DOUBLE / (n_users::DOUBLE * n_movies::DOUBLE) END AS sparsity,
       CASE WHEN n_users * n_movies > 0
            THEN n_users::DOUBLE * n_movies::DOUBLE * 8.0 / 1e6 ELSE {empty_mb} END AS dense_mb
FROM (SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
             count(DISTINCT movie_id) AS n_movies FROM {table}) AS c"""


SUBSET_SPARSITY_SQL = "WITH " + ACTIVE_SUBSET_CTE + _sparsity_of("s")

RATINGS_PROFILE_SQL = _D + _sparsity_of("d", empty_mb="0")

DATASET_PROFILE_SQL = "WITH " + ACTIVE_SUBSET_CTE + """
SELECT 'raw' AS stage, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies FROM movie_ratings
UNION ALL
SELECT 'subset', count(*), count(DISTINCT user_id), count(DISTINCT movie_id) FROM s"""

MOST_RATED_SQL = _D + """,
top AS (SELECT movie_id, count(*) AS num_ratings,
               row_number() OVER (ORDER BY count(*) DESC, movie_id) AS rank
        FROM d GROUP BY movie_id QUALIFY rank <= 10)
SELECT rank::INT AS rank, movie_id, title, num_ratings FROM top JOIN movies USING (movie_id)"""
