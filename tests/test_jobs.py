"""End-to-end jobs over the sf0.01 tables: what they write and return."""

import math
import os

from reelrank.plans import jobs
from reelrank.sources import files


def test_build_training_subset_writes_its_exports(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    out = scratch + "/build"
    subset = jobs.build_training_subset(spark, root, out)
    n = subset.count()
    assert n == jobs.active_subset(spark, root).count() > 0
    assert spark.read.parquet(out + "/ratings_subset.parquet").count() == n
    assert files.read_ratings_csv(spark, out + "/ratings_subset.csv").count() == n
    movies = files.read_csv_header(spark, out + "/movies_subset.csv")
    kept = {r.movie_id for r in subset.select("movie_id").distinct().collect()}
    assert {r.movie_id for r in movies.collect()} <= kept
    wide = spark.read.option("header", "true").csv(out + "/genre_matrix.csv")
    assert wide.columns[0] == "movie_id" and wide.count() == movies.count()
    assert wide.columns[1:] == sorted(wide.columns[1:], key=lambda g: g.encode("utf-8"))
    users = [int(r.user_id) for r in spark.read.option("header", "true").csv(out + "/user_ids.csv").collect()]
    assert sorted(users) == sorted({r.user_id for r in subset.collect()})
    profile = {r.stage: r for r in spark.read.parquet(out + "/profile.parquet").collect()}
    assert profile["after"].n_ratings == n and profile["before"].n_ratings >= n


def test_holdout_split_sizes_and_training_on_train_only(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    row = jobs.holdout_evaluate(spark, root, scratch + "/holdout",
                                jobs.TrainParams(k=4, lam=2.0, alpha=0.03, steps=5)).collect()[0]
    n = jobs.active_subset(spark, root).count()
    assert row.n_train == math.floor(0.8 * n) and row.n_train + row.n_test == n
    assert math.isfinite(row.rmse_model) and math.isfinite(row.rmse_baseline)
    split = spark.read.parquet(scratch + "/holdout/split")
    assert split.where("is_train").count() == row.n_train
