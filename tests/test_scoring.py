"""Scores and lists of a model small enough to work out by hand."""

import numpy as np

from reelrank.operators import recommend
from reelrank.sources.model_store import FactorModel

from table_shapes import RATINGS

REQUESTS = "request_id long, user_id long"


def _model(spark):
    return FactorModel(
        movies=spark.createDataFrame([(1, 3.0, [1.0, 0.0]), (2, 2.0, [0.0, 2.0]), (3, None, None)],
                                     "movie_id long, item_mean double, factors array<double>"),
        users=spark.createDataFrame([(7, [1.0, 0.5])], "user_id long, factors array<double>"))


def _ratings(spark):
    return spark.createDataFrame([(7, 1, 4.0, 0), (8, 2, 4.0, 0), (9, 3, 1.0, 0), (9, 4, 1.0, 0)], RATINGS)


def test_score_all_counts_missing_parts_as_zero(spark):
    asked = spark.createDataFrame([(1, 7), (2, 8), (3, 8), (4, None), (5, 99)], REQUESTS)
    got = recommend.score_all(asked, _ratings(spark), _model(spark), k=2).collect()
    assert sorted(map(tuple, got)) == [(7, 1, 4.0), (7, 2, 3.0), (7, 3, 0.0), (7, 4, 0.0),
                                       (8, 1, 3.0), (8, 2, 2.0), (8, 3, 0.0), (8, 4, 0.0)]


def test_eligible_candidates_leave_out_rated_movies(spark):
    asked = spark.createDataFrame([(1, 7), (2, 9), (3, None), (4, 99)], REQUESTS)
    got = recommend.eligible_candidates(asked, _ratings(spark), min_ratings=1).collect()
    assert sorted(map(tuple, got)) == [(7, 2), (7, 3), (7, 4), (9, 1), (9, 2)]
