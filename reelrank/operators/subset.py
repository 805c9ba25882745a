"""Active-subset cuts over the interaction table.

Each cut counts ratings per key with a partial (map-side) aggregation and
keeps the qualifying keys with a left-semi join, so the ratings themselves
are never grouped by a possibly hot user or movie.  The key tables are as
large as the number of movies or users; adaptive execution broadcasts them
when their measured size is small and splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.cleaning import CLEAN_RATINGS_CTE
from reelrank.session import checkpoint_root

# Defaults of the training-subset cut.
MOVIE_MIN_RATINGS = 100
USER_MIN_RATINGS = 50
MAX_USERS = 8000
MAX_MOVIES = 4000
# Users below this many ratings get cold-start treatment.
MIN_RATINGS_THRESHOLD = 5


def key_counts(ratings: DataFrame, key: str, name: str = "n_ratings") -> DataFrame:
    return ratings.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def min_support(ratings: DataFrame, key: str, minimum: int) -> DataFrame:
    """Rows whose ``key`` has at least ``minimum`` rows (inclusive)."""
    kept = key_counts(ratings, key).where(F.col("n_ratings") >= minimum).select(key)
    return ratings.join(kept, key, "left_semi").select(*ratings.columns)


def min_item_support(ratings: DataFrame, minimum: int = MOVIE_MIN_RATINGS) -> DataFrame:
    return min_support(ratings, "movie_id", minimum)


def min_user_activity(ratings: DataFrame, minimum: int = USER_MIN_RATINGS) -> DataFrame:
    return min_support(ratings, "user_id", minimum)


def cap_top(ratings: DataFrame, key: str, n: int) -> DataFrame:
    """Rows of the ``n`` keys with most rows; count ties go to the smaller id.

    The ranking is a top-n (each task keeps its n best, one task merges
    n x tasks rows), bounded by ``n`` rather than by the data.
    """
    top = (key_counts(ratings, key)
           .orderBy(F.desc("n_ratings"), F.asc(key))
           .limit(n)
           .select(key))
    return ratings.join(top, key, "left_semi").select(*ratings.columns)


def cap_top_users(ratings: DataFrame, n: int = MAX_USERS) -> DataFrame:
    return cap_top(ratings, "user_id", n)


def cap_top_items(ratings: DataFrame, n: int = MAX_MOVIES) -> DataFrame:
    return cap_top(ratings, "movie_id", n)


def _top_keys(ratings: DataFrame, key: str, n: int) -> DataFrame:
    return (key_counts(ratings, key).orderBy(F.desc("n_ratings"), F.asc(key)).limit(n).select(key))


def _supported_keys(ratings: DataFrame, key: str, minimum: int) -> DataFrame:
    return key_counts(ratings, key).where(F.col("n_ratings") >= minimum).select(key)


def active_subset(ratings: DataFrame, movie_min: int = MOVIE_MIN_RATINGS,
                  user_min: int = USER_MIN_RATINGS, max_users: int = MAX_USERS,
                  max_movies: int = MAX_MOVIES) -> DataFrame:
    """Movie support, user activity, top users, top movies: one ordered pass.

    Each step recounts on the previous step's output.  The pass is not
    iterated to a fixed point, so later steps may push counts back under
    earlier thresholds.

    Every step needs its input twice (to count and to filter), so chaining
    the four cuts would repeat the whole plan 16 times.  Instead the ratings
    are persisted while the four key sets (one row per kept movie or user,
    small next to the ratings) are computed and checkpointed in turn; the
    result is the ratings filtered once by the last movie and user sets.
    """
    checkpoint_root(ratings.sparkSession)
    level = ratings.storageLevel
    cached_by_caller = level.useMemory or level.useDisk
    d = ratings if cached_by_caller else ratings.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        movies1 = _supported_keys(d, "movie_id", movie_min).checkpoint(eager=True)
        s1 = d.join(movies1, "movie_id", "left_semi")
        users2 = _supported_keys(s1, "user_id", user_min).checkpoint(eager=True)
        s2 = s1.join(users2, "user_id", "left_semi")
        users3 = _top_keys(s2, "user_id", max_users).checkpoint(eager=True)
        s3 = s1.join(users3, "user_id", "left_semi")
        movies4 = _top_keys(s3, "movie_id", max_movies).checkpoint(eager=True)
    finally:
        if not cached_by_caller:
            d.unpersist()
    # users3 lies within users2 and movies4 within movies1.
    return (ratings.join(movies4, "movie_id", "left_semi").join(users3, "user_id", "left_semi")
            .select(*ratings.columns))


def sparse_users(ratings: DataFrame, threshold: int = MIN_RATINGS_THRESHOLD) -> DataFrame:
    """Users with at least one and fewer than ``threshold`` ratings."""
    return key_counts(ratings, "user_id").where(F.col("n_ratings") < threshold)


# Equivalent SQL (DuckDB).  Every statement starts from the clean table d.

_ROWS = "SELECT user_id, movie_id, rating, timestamp FROM "

MIN_ITEM_SUPPORT_SQL = ("WITH " + CLEAN_RATINGS_CTE + " " + _ROWS + """d
WHERE movie_id IN (SELECT movie_id FROM d GROUP BY movie_id HAVING count(*) >= 100)""")

MIN_USER_ACTIVITY_SQL = ("WITH " + CLEAN_RATINGS_CTE + " " + _ROWS + """d
WHERE user_id IN (SELECT user_id FROM d GROUP BY user_id HAVING count(*) >= 50)""")

CAP_TOP_USERS_SQL = ("WITH " + CLEAN_RATINGS_CTE + " " + _ROWS + """d
WHERE user_id IN (SELECT user_id FROM d GROUP BY user_id
                  ORDER BY count(*) DESC, user_id LIMIT 8000)""")

CAP_TOP_ITEMS_SQL = ("WITH " + CLEAN_RATINGS_CTE + " " + _ROWS + """d
WHERE movie_id IN (SELECT movie_id FROM d GROUP BY movie_id
                   ORDER BY count(*) DESC, movie_id LIMIT 4000)""")

# The active subset as common table expressions ending in s.
ACTIVE_SUBSET_CTE = CLEAN_RATINGS_CTE + """,
s1 AS (SELECT * FROM d WHERE movie_id IN
       (SELECT movie_id FROM d GROUP BY movie_id HAVING count(*) >= 100)),
s2 AS (SELECT * FROM s1 WHERE user_id IN
       (SELECT user_id FROM s1 GROUP BY user_id HAVING count(*) >= 50)),
s3 AS (SELECT * FROM s2 WHERE user_id IN
       (SELECT user_id FROM s2 GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 8000)),
s AS (SELECT * FROM s3 WHERE movie_id IN
      (SELECT movie_id FROM s3 GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 4000))"""

ACTIVE_SUBSET_SQL = "WITH " + ACTIVE_SUBSET_CTE + " " + _ROWS + "s"

SPARSE_USERS_SQL = ("WITH " + CLEAN_RATINGS_CTE + """
SELECT user_id, count(*) AS n_ratings FROM d GROUP BY user_id HAVING count(*) < 5""")
