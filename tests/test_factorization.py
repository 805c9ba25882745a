import math

import numpy as np
import pytest
from reelrank.operators.recommend import personalized_lists
from reelrank.sources.model_store import FactorModel

# Hand-sized model: rank 1, lambda 1, alpha 0.1.
RATINGS = [(1, 10, 5.0, 1), (2, 10, 3.0, 1), (1, 20, 4.0, 1), (3, 20, 1.0, 1), (2, 30, 2.0, 1)]
ITEM_F = {10: [1.0], 20: [0.5], 30: [-1.0]}
USER_F = {1: [1.0], 2: [-0.5], 3: [0.0]}


def _frames(spark):
    ratings = spark.createDataFrame(RATINGS, "user_id long, movie_id long, rating double, timestamp long")
    means = {10: 4.0, 20: 2.5, 30: 2.0}
    model = FactorModel(
        movies=spark.createDataFrame([(m, means[m], f) for m, f in ITEM_F.items()],
                                     "movie_id long, item_mean double, factors array<double>"),
        users=spark.createDataFrame([(u, f) for u, f in USER_F.items()],
                                    "user_id long, factors array<double>"))
    return ratings, model


def test_personalized_lists_by_hand(spark):
    ratings, model = _frames(spark)
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    got = sorted((r.user_id, r.rank, r.movie_id, round(r.predicted_rating, 9))
                 for r in personalized_lists(users, ratings, model, n=5, k=1, min_ratings=1).collect())
    assert got == [(1, 1, 30, 1.0), (2, 1, 20, 2.25), (3, 1, 10, 4.0), (3, 2, 30, 2.0)]
    only_two = personalized_lists(users, ratings, model, n=5, k=1, min_ratings=2).collect()
    assert all(r.user_id != 1 for r in only_two)


def _random_problem(spark, n_users=12, n_movies=9, seed=3):
    rng = np.random.default_rng(seed)
    rows = [(u, m, float(rng.integers(1, 11)) / 2, 0)
            for u in range(n_users) for m in range(n_movies) if rng.random() < 0.6]
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double, timestamp long")
