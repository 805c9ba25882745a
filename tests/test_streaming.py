import os

from pyspark.sql import functions as F

from reelrank.operators import cleaning
from reelrank.sources.model_store import FactorModel
from reelrank.streaming import ingest, serve

from table_shapes import MOVIES, RATINGS


def _write_batch(spark, rows, folder, name):
    spark.createDataFrame(rows, RATINGS).coalesce(1).write.parquet(os.path.join(folder, name))


def test_ingest_restart_gives_same_table(spark, scratch):
    src = scratch + "/feed"
    first = [(1, 10, 3.0, 100), (1, 10, 3.0, 100), (2, 10, None, 5), (1, 20, 4.0, 50)]
    second = [(1, 10, 5.0, 200), (1, 20, 1.0, 10), (None, 3, 2.0, 1), (3, 30, float("inf"), 1)]
    _write_batch(spark, first, src, "part1")
    paths = ingest.IngestPaths(scratch + "/ingest")
    # Each batch is its own folder of files; the glob picks up both.
    ingest.run_ingest(spark, src + "/*", paths)
    _write_batch(spark, second, src, "part2")
    ingest.run_ingest(spark, src + "/*", paths)
    ingest.run_ingest(spark, src + "/*", paths)
    table = {(r.user_id, r.movie_id): (r.rating, r.timestamp) for r in ingest.read_table(spark, paths).collect()}
    assert table == {(1, 10): (5.0, 200), (1, 20): (4.0, 50)}
    assert ingest.read_quarantine(spark, paths).count() == 3
    expect = cleaning.interaction_table(spark.createDataFrame(first + second, RATINGS))
    assert sorted(ingest.read_table(spark, paths).collect()) == sorted(expect.collect())


def test_serve_answers_each_request_once(spark, scratch):
    reqs_schema = "request_id long, requested_at timestamp_ntz, user_id long, genres string, n_recs int"
    src = scratch + "/requests"
    a = [(1, None, None, None, 2), (2, None, None, None, None)]
    b = [(1, None, None, None, 2), (3, None, None, None, 1)]
    spark.createDataFrame(a, reqs_schema).coalesce(1).write.parquet(src + "/p1")
    ratings = spark.createDataFrame([(u, m, float(m), 0) for u in range(30) for m in (1, 2, 3)], RATINGS)
    movies = spark.createDataFrame([(m, f"M{m}", "x") for m in (1, 2, 3)], MOVIES)
    model = FactorModel(
        movies=spark.createDataFrame([], "movie_id long, item_mean double, factors array<double>"),
        users=spark.createDataFrame([], "user_id long, factors array<double>"))
    out = scratch + "/served"
    serve.serve_requests(spark, src + "/*", out, ratings, movies, model)
    spark.createDataFrame(b, reqs_schema).coalesce(1).write.parquet(src + "/p2")
    serve.serve_requests(spark, src + "/*", out, ratings, movies, model)
    got = sorted((r.request_id, r.rank, r.movie_id) for r in serve.read_answers(spark, out).collect())
    assert got == [(1, 1, 3), (1, 2, 2), (2, 1, 3), (2, 2, 2), (2, 3, 1), (3, 1, 3)]
    raw = serve.read_answers(spark, out)
    assert raw.groupBy("request_id", "rank").count().where(F.col("count") > 1).count() == 0


def test_views_replace_re_rates_across_restarts(spark, scratch):
    src = scratch + "/feed"
    first = [(1, 10, 3.0, 100), (1, 10, 3.0, 100), (2, 10, 4.0, 5), (1, 20, 4.0, 50), (3, 20, 2.0, 1)]
    second = [(1, 10, 5.0, 200), (2, 10, 1.0, 1), (1, 20, float("nan"), 60), (4, 30, 2.5, 9)]
    _write_batch(spark, first, src, "part1")
    paths = ingest.IngestPaths(scratch + "/ingest")
    ingest.run_ingest(spark, src + "/*", paths)
    # An interrupted write of the next manifest is passed over.
    os.makedirs(paths.table + "/manifest/version=1")
    _write_batch(spark, second, src, "part2")
    ingest.run_ingest(spark, src + "/*", paths)
    ingest.run_ingest(spark, src + "/*", paths)
    assert sorted(ingest.item_stats_view(spark, paths).collect()) == [(10, 4.5, 2), (20, 3.0, 2), (30, 2.5, 1)]
    assert sorted(ingest.sparse_users_view(spark, paths).collect()) == [(1, 2), (2, 1), (3, 1), (4, 1)]
    movies = spark.createDataFrame([(10, "Ten", "x"), (20, "Twenty", "x")], MOVIES)
    top = ingest.popularity_view(spark, paths, movies, n=5, min_ratings=2).collect()
    assert sorted((r.rank, r.title) for r in top) == [(1, "Ten"), (2, "Twenty")]


def test_a_replayed_batch_keeps_its_first_answers(spark, scratch):
    out, requests = scratch + "/served", scratch + "/requests"
    spark.createDataFrame([(1, None, None, None, 2)], "request_id long, requested_at timestamp_ntz, user_id long, "
                          "genres string, n_recs int").coalesce(1).write.parquet(requests + "/p1")
    movies = spark.createDataFrame([(m, f"M{m}", "x") for m in (1, 2, 3)], MOVIES)
    model = FactorModel(
        movies=spark.createDataFrame([], "movie_id long, item_mean double, factors array<double>"),
        users=spark.createDataFrame([], "user_id long, factors array<double>"))

    def run(sign):
        rated = [(u, m, sign * float(m), 0) for u in range(30) for m in (1, 2, 3)]
        serve.serve_requests(spark, requests + "/*", out, spark.createDataFrame(rated, RATINGS), movies, model)
        return sorted((r.rank, r.movie_id) for r in serve.read_answers(spark, out).collect())

    assert run(1) == [(1, 3), (2, 2)]
    # Without its commit record the batch runs again, now over other ratings.
    for name in ("0", ".0.crc"):
        os.remove(f"{out}/_checkpoint/commits/{name}")
    assert run(-1) == [(1, 3), (2, 2)]
