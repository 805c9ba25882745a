"""Held-out accuracy and approximate profiles against exact answers."""

import os

import numpy as np
from pyspark.sql import functions as F
from reelrank.operators import stats
from reelrank.operators.evaluation import baseline_predict, compare_models, score_pairs
from reelrank.operators.identity import pseudonymize_users, resolve_display_names
from reelrank.sources import tables

from table_shapes import RATINGS


def _planted(spark, n_users=80, n_movies=50, seed=11):
    # Ratings with an item effect and a one-dimensional taste, made up for the test.
    rng = np.random.default_rng(seed)
    taste = rng.choice([-1.0, 1.0], n_users)
    appeal = rng.normal(0, 1, n_movies)
    effect = rng.normal(0, 0.5, n_movies)
    rows = []
    for u in range(n_users):
        for m in range(n_movies):
            if rng.random() < 0.5:
                r = 3.0 + effect[m] + 0.9 * taste[u] * appeal[m] + rng.normal(0, 0.2)
                rows.append((u, m, float(np.clip(np.round(r * 2) / 2, 0.5, 5.0)), 0))
    return spark.createDataFrame(rows, RATINGS)


def test_approximate_profile_is_close(spark, data_root):
    raw = tables.ratings(spark, os.path.join(data_root, "sf0.01"))
    approx = stats.approx_dataset_profile(raw).collect()[0]
    exact = raw.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u"),
                    F.count_distinct("movie_id").alias("m")).collect()[0]
    assert approx.n_rows == exact.n
    assert abs(approx.approx_users - exact.u) <= 0.02 * exact.u
    assert abs(approx.approx_movies - exact.m) <= 0.02 * exact.m


def test_approximate_top_movies_are_close(spark, data_root):
    raw = tables.ratings(spark, os.path.join(data_root, "sf0.01"))
    counts = {r.movie_id: r.c for r in raw.where(F.col("movie_id").isNotNull())
              .groupBy("movie_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    total = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[9]
    got = stats.approx_most_rated(raw).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1)) and len(got) <= 10
    for r in got:
        assert abs(r.approx_num_ratings - counts[r.movie_id]) <= 0.001 * total
        assert counts[r.movie_id] >= tenth - 0.002 * total
    listed = {r.movie_id for r in got}
    assert all(m in listed for m, c in counts.items() if c > tenth + 0.002 * total)


def test_pseudonyms_for_every_user_of_the_table(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    ratings, tokens = tables.ratings(spark, root), tables.name_tokens(spark, root)
    names = pseudonymize_users(ratings, tokens).cache()
    users = ratings.where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    assert names.count() == users == names.select("display_name").distinct().count()
    resolved = resolve_display_names(tables.rec_requests(spark, root), names).collect()
    by_name = {r.display_name: r.user_id for r in names.collect()}
    ranks = sorted(by_name, key=lambda s: s.encode("utf-8"))
    for r in resolved:
        if r.display_name is not None:
            assert by_name[r.display_name] == r.user_id
            assert ranks[r.name_rank - 1] == r.display_name
