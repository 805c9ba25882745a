"""Dense rating rows: one array entry per named user, and a mask of the entries that are ratings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ranking import global_rank
from reelrank.operators.subset import ACTIVE_SUBSET_CTE


def user_positions(users: DataFrame) -> DataFrame:
    """``user_id`` and its ``position`` in the ascending list of distinct ids, from 0."""
    ids = users.select("user_id").where("user_id is not null").distinct()
    return global_rank(ids, [F.col("user_id")], "position")


def rating_pivot(ratings: DataFrame, positions: DataFrame) -> DataFrame:
    """``ratings`` and ``rated`` of each movie that a user of ``positions`` rated.

    Both arrays have an entry for every user of ``positions``: the rating and
    1, or 0 and 0 where the user has none.  A task holds one movie's ratings
    at a time, at most one for each named user.
    """
    n_users = positions.count()

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values, mask = np.zeros(n_users), np.zeros(n_users, dtype=np.int32)
        values[rows["position"]], mask[rows["position"]] = rows["rating"], 1
        return pd.DataFrame({"movie_id": [key[0]], "ratings": [values], "rated": [mask]})

    return (ratings.join(positions, "user_id").select("movie_id", "position", "rating")
            .groupBy("movie_id").applyInPandas(fill, "movie_id long, ratings array<double>, rated array<int>"))


# Equivalent SQL (DuckDB) for all users of the active subset.
RATING_ROWS_SQL = "WITH " + ACTIVE_SUBSET_CTE + """
SELECT m.movie_id, list(coalesce(s.rating, 0) ORDER BY u.user_id) AS ratings,
       list((s.rating IS NOT NULL)::INT ORDER BY u.user_id) AS rated
FROM (SELECT DISTINCT movie_id FROM s) m CROSS JOIN (SELECT DISTINCT user_id FROM s) u
LEFT JOIN s ON s.movie_id = m.movie_id AND s.user_id = u.user_id
GROUP BY m.movie_id"""
