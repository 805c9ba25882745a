"""Ratings-feed cleaning: canonical columns, validity, quarantine, the
one-rating-per-pair interaction table and a data-quality report."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Raw rating rows that one task reduces to one per pair.
ROWS_PER_TASK = 1 << 18
RATING_COLUMNS = ["user_id", "movie_id", "rating", "timestamp"]
_INF = float("inf")
# The Unix epoch as a zone-less timestamp; adding seconds to it reads epoch
# seconds as UTC whatever the session time zone.
def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def finite(col: Column) -> Column:
    """True for a finite double; false for null, NaN and infinities."""
    return col.isNotNull() & ~F.isnan(col) & (col > F.lit(-_INF)) & (col < F.lit(_INF))


def is_valid() -> Column:
    """A rating row is usable when both keys are set and the rating is finite."""
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & finite(F.col("rating"))


def canonical_columns(ratings: DataFrame) -> DataFrame:
    """Rename to the canonical (user_id, item_id, rating, ts) form.

    ``ts`` is the epoch-seconds timestamp as a zone-less timestamp read as UTC.
    Nothing is filtered.
    """
    return ratings.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("movie_id").cast("bigint").alias("item_id"),
        F.col("rating").cast("double").alias("rating"),
        F.timestamp_add("SECOND", F.col("timestamp"), _epoch_ntz()).alias("ts"),
    )


def valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.where(is_valid())


def interaction_table(ratings: DataFrame) -> DataFrame:
    """One clean rating per (user_id, movie_id).

    Invalid rows are dropped; among a pair's rows the greatest timestamp wins,
    then the greatest rating, so file order, late arrivals and exact repeats
    do not matter.  The aggregation is keyed by the pair, so no single user or
    movie can concentrate the shuffle, and the number of tasks follows that of
    the rows, so the memory of a task does not grow with the feed.
    """
    tasks = math.ceil(ratings.count() / ROWS_PER_TASK) or 1
    # Both steps aggregate numbers in hash tables over one exchange by pair.
    return (valid_ratings(ratings).select("user_id", "movie_id", "rating", "timestamp")
            .repartition(tasks, "user_id", "movie_id")
            .groupBy("user_id", "movie_id", "timestamp").agg(F.max("rating").alias("rating"))
            .groupBy("user_id", "movie_id")
            .agg(F.max_by("rating", "timestamp").alias("rating"), F.max("timestamp").alias("timestamp")))


def invalid_reason() -> Column:
    return (F.when(F.col("user_id").isNull() | F.col("movie_id").isNull(), F.lit("null_key"))
            .when(F.col("rating").isNull(), F.lit("null_rating"))
            .when(~finite(F.col("rating")), F.lit("nonfinite_rating")))


def quarantine_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows that cannot be used, each with the first reason that applies."""
    return (ratings.select(*RATING_COLUMNS, invalid_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def off_scale(rating: Column) -> Column:
    """A finite rating outside the half-star 0.5..5 scale."""
    return (rating < 0.5) | (rating > 5.0) | (F.pmod(rating * 2.0, F.lit(1.0)) != 0.0)


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One-row data-quality report of a raw ratings feed.

    Counts rows, null keys, null and non-finite ratings, repeated rows (rows
    minus distinct rows, NaN equal to NaN), pairs with two or more distinct
    valid rows, valid rows of movies missing from the catalogue and valid
    ratings off the half-star scale.  Exact repeats are first collapsed with
    a count (a map-side combine), then a second pair-keyed aggregation yields
    the report.  Only counts per movie meet the catalogue, so no step gathers
    a user or movie into one task.
    """
    distinct_rows = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    orphans = (valid_ratings(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_orphan_rows"))
               .join(movies.select("movie_id"), "movie_id", "left_anti").select("n_orphan_rows"))
    c = F.col("c")
    valid = is_valid()

    def rows_where(cond: Column) -> Column:
        return F.sum(F.when(cond, c).otherwise(F.lit(0)))

    per_pair = distinct_rows.groupBy("user_id", "movie_id").agg(
        F.sum(c).alias("n_rows"),
        F.sum(c - 1).alias("n_repeat_rows"),
        rows_where(F.col("user_id").isNull() | F.col("movie_id").isNull()).alias("n_null_key"),
        rows_where(F.col("rating").isNull()).alias("n_null_rating"),
        rows_where(F.col("rating").isNotNull() & ~finite(F.col("rating"))).alias("n_nonfinite_rating"),
        rows_where(valid & off_scale(F.col("rating"))).alias("n_off_scale"),
        F.count_if(valid).alias("_valid_versions"),
    )
    total = [F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
             for name in ("n_rows", "n_null_key", "n_null_rating", "n_nonfinite_rating",
                          "n_repeat_rows")]
    return per_pair.unionByName(orphans, allowMissingColumns=True).agg(
        *total,
        F.count_if(F.col("_valid_versions") >= 2).alias("n_rerated_pairs"),
        F.coalesce(F.sum("n_orphan_rows"), F.lit(0)).cast("bigint").alias("n_orphan_rows"),
        F.coalesce(F.sum("n_off_scale"), F.lit(0)).cast("bigint").alias("n_off_scale"),
    )


# Equivalent SQL (DuckDB, over views named after the input tables).

# The clean interaction table as a common table expression named d.
CLEAN_RATINGS_CTE = """d AS (
  SELECT user_id, movie_id, latest.r AS rating, latest.t AS timestamp
  FROM (SELECT user_id, movie_id, max({'t': timestamp, 'r': rating}) AS latest
        FROM movie_ratings
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
          AND isfinite(rating)
        GROUP BY user_id, movie_id) AS pairs)"""

INTERACTION_TABLE_SQL = ("WITH " + CLEAN_RATINGS_CTE
                         + " SELECT user_id, movie_id, rating, timestamp FROM d")

RAW_RATINGS_SQL = "SELECT user_id, movie_id, rating, timestamp FROM movie_ratings"

CANONICAL_COLUMNS_SQL = """
SELECT user_id, movie_id AS item_id, rating, make_timestamp(timestamp * 1000000) AS ts
FROM movie_ratings"""

QUARANTINED_RATINGS_SQL = """
SELECT user_id, movie_id, rating, timestamp,
       CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'null_key'
            WHEN rating IS NULL THEN 'null_rating'
            ELSE 'nonfinite_rating' END AS reason
FROM movie_ratings
WHERE user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR NOT isfinite(rating)"""

RATINGS_QUALITY_REPORT_SQL = """
WITH r AS (
  SELECT *, (user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
             AND isfinite(rating)) AS valid
  FROM movie_ratings),
dist AS (SELECT DISTINCT user_id, movie_id, rating, timestamp, valid FROM r)
SELECT
  (SELECT count(*) FROM r) AS n_rows,
  (SELECT count(*) FROM r WHERE user_id IS NULL OR movie_id IS NULL) AS n_null_key,
  (SELECT count(*) FROM r WHERE rating IS NULL) AS n_null_rating,
  (SELECT count(*) FROM r WHERE rating IS NOT NULL AND NOT isfinite(rating)) AS n_nonfinite_rating,
  (SELECT count(*) FROM r) - (SELECT count(*) FROM dist) AS n_repeat_rows,
  (SELECT count(*) FROM (SELECT user_id, movie_id FROM dist WHERE valid
                         GROUP BY user_id, movie_id HAVING count(*) >= 2) AS p) AS n_rerated_pairs,
  (SELECT count(*) FROM r WHERE valid
     AND movie_id NOT IN (SELECT movie_id FROM movies)) AS n_orphan_rows,
  (SELECT count(*) FROM r WHERE valid
     AND (rating < 0.5 OR rating > 5 OR rating * 2 <> floor(rating * 2))) AS n_off_scale"""
