"""End-to-end batch jobs: each reads input tables, writes its outputs under
``out_dir`` and returns its main result, read back from what it wrote."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import (audit, backtest, catalog, cleaning, factorization, fold_in, hybrid, neighbours, ranking,
                                recommend, stats, subset, tuning)
from reelrank.operators.evaluation import baseline_predict, compare_models, rmse, score_pairs
from reelrank.operators.identity import pseudonymize_users
from reelrank.operators.posters import poster_match
from reelrank.session import checkpoint_root
from reelrank.sources import files, tables
from reelrank.sources.model_store import FactorModel, load_model, model_from_tables, save_model
from reelrank.sources.versioned import complete_folders, write_once


@dataclass
class SubsetParams:
    movie_min: int = subset.MOVIE_MIN_RATINGS
    user_min: int = subset.USER_MIN_RATINGS
    max_users: int = subset.MAX_USERS
    max_movies: int = subset.MAX_MOVIES


@dataclass
class TrainParams:
    k: int = factorization.NUM_FACTORS
    lam: float = factorization.LAMBDA
    alpha: float = factorization.ALPHA
    steps: int = factorization.NUM_STEPS
    seed: int = factorization.SEED
    solver: str = "blocks"


def _out(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def clean_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The interaction table of the raw feed in ``root``."""
    return cleaning.interaction_table(tables.ratings(spark, root))


def shared_clean_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The interaction table written once to the shared checkpoint folder,
    for jobs that read it in several branches (each branch then scans the
    written copy instead of re-aggregating the raw feed)."""
    checkpoint_root(spark)
    return clean_ratings(spark, root).checkpoint(eager=True)


def active_subset(spark: SparkSession, root: str, params: SubsetParams = SubsetParams()) -> DataFrame:
    return subset.active_subset(clean_ratings(spark, root), params.movie_min, params.user_min,
                                params.max_users, params.max_movies)


def build_training_subset(spark: SparkSession, root: str, out_dir: str,
                          params: SubsetParams = SubsetParams()) -> DataFrame:
    """Cut the active subset and export it with its catalogue, genre matrix,
    id lists and a profile report; returns the written subset."""
    raw = tables.ratings(spark, root)
    movies = tables.movies(spark, root)
    # The clean table feeds the cut and the before-profile; keep it for the job.
    d = cleaning.interaction_table(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cut = subset.active_subset(d, params.movie_min, params.user_min, params.max_users,
                                   params.max_movies)
        files.write_parquet(cut, _out(out_dir, "ratings_subset.parquet"))
        written = spark.read.parquet(_out(out_dir, "ratings_subset.parquet"))
        before = stats.with_sparsity(stats.counts(d)).select(F.lit("before").alias("stage"), "*")
        after = stats.with_sparsity(stats.counts(written)).select(F.lit("after").alias("stage"), "*")
        before.unionByName(after).write.mode("errorifexists").parquet(
            _out(out_dir, "profile.parquet"))
    finally:
        d.unpersist()
    files.write_csv(written, _out(out_dir, "ratings_subset.csv"))
    kept = catalog.restrict_catalog(movies, written)
    files.write_csv(kept, _out(out_dir, "movies_subset.csv"))
    files.write_csv(catalog.genre_matrix_wide(kept), _out(out_dir, "genre_matrix.csv"))
    ids = ranking.dense_id_index(written)
    files.write_csv(ids.where(F.col("side") == "user").select(F.col("id").alias("user_id"))
                    .orderBy("user_id"), _out(out_dir, "user_ids.csv"))
    files.write_csv(ids.where(F.col("side") == "movie").select(F.col("id").alias("movie_id"))
                    .orderBy("movie_id"), _out(out_dir, "movie_ids.csv"))
    return written


def explore_ratings_profile(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Profile of the clean ratings with the histogram, most-rated list and
    popularity baseline written beside it; returns the one-row profile."""
    # Four outputs read the clean table; keep it for the job.
    d = clean_ratings(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    movies = tables.movies(spark, root)
    try:
        stats.rating_histogram(d).write.mode("errorifexists").parquet(
            _out(out_dir, "rating_histogram"))
        most_rated(d, movies).write.mode("errorifexists").parquet(_out(out_dir, "most_rated"))
        recommend.popularity_recommend(d, movies).write.mode("errorifexists").parquet(
            _out(out_dir, "popularity"))
        # An empty table takes no room.
        stats.sparsity(d).na.fill(0.0, ["dense_mb"]).write.mode("errorifexists").parquet(_out(out_dir, "profile"))
    finally:
        d.unpersist()
    return spark.read.parquet(_out(out_dir, "profile"))


def most_rated(ratings: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """The n movies with most ratings (ties to the smaller id), with titles."""
    from pyspark.sql import Window
    order = [F.desc("num_ratings"), F.asc("movie_id")]
    top = stats.item_stats(ratings).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return recommend.with_titles(ranked, movies).select("rank", "movie_id", "title", "num_ratings")


def train_model(spark: SparkSession, ratings: DataFrame, state_dir: str,
                params: TrainParams = TrainParams(), initial: DataFrame | None = None):
    return factorization.train(ratings, state_dir, initial=initial, k=params.k, lam=params.lam,
                               alpha=params.alpha, steps=params.steps, seed=params.seed,
                               solver=params.solver)


def _saved_once(spark: SparkSession, model: FactorModel, path: str) -> FactorModel:
    """Save ``model`` under ``path`` unless an earlier run has finished doing so; load it."""
    # The user factors are written last, so a model with finished ones is whole.
    if not complete_folders(spark, f"{path}/attempt=*/user_factors"):
        save_model(model, f"{path}/attempt={uuid.uuid4().hex[:12]}")
    return load_model(spark, complete_folders(spark, f"{path}/attempt=*/user_factors")[0].rsplit("/", 1)[0])


def train_recommender_model(spark: SparkSession, root: str, out_dir: str,
                            params: TrainParams = TrainParams(),
                            subset_params: SubsetParams = SubsetParams()) -> DataFrame:
    """Train on the active subset and save item means, factors and the cost
    history; returns (side, id, factors, item_mean).

    A job that stopped goes on in the same ``out_dir`` from its last saved step.
    """
    s = active_subset(spark, root, subset_params)
    s = write_once(s, _out(out_dir, "subset"))
    result = train_model(spark, s, _out(out_dir, "state"), params)
    write_once(factorization.loss_history(spark, result.history), _out(out_dir, "loss_history"))
    saved = _saved_once(spark, result.model, _out(out_dir, "model"))
    movies = saved.movies.select(F.lit("movie").alias("side"), F.col("movie_id").alias("id"),
                                 "factors", "item_mean")
    users = saved.users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"),
                               "factors", F.lit(None).cast("double").alias("item_mean"))
    return movies.unionByName(users)


def holdout_evaluate(spark: SparkSession, root: str, out_dir: str,
                     params: TrainParams = TrainParams(), train_fraction: float = 0.8,
                     split_seed: int = 42, subset_params: SubsetParams = SubsetParams()) -> DataFrame:
    """Seeded 80/20 split of the active subset, training on the train part
    and scoring the test part against the item-average baseline."""
    split = write_once(ranking.train_test_split(active_subset(spark, root, subset_params), train_fraction, split_seed),
                       _out(out_dir, "split"))
    return _evaluate_split(spark, split, out_dir, params)


def holdout_evaluate_fixed_steps(spark: SparkSession, root: str, out_dir: str, params: TrainParams = TrainParams(),
                                 train_fraction: float = 0.8,
                                 subset_params: SubsetParams = SubsetParams()) -> DataFrame:
    """:func:`holdout_evaluate` with a split and starting factors that any system can repeat."""
    split = write_once(tuning.digest_split(active_subset(spark, root, subset_params), train_fraction, params.seed),
                       _out(out_dir, "split"))
    return _evaluate_split(spark, split, out_dir, params,
                           tuning.digest_factors(split.where("is_train"), params.k, params.seed))


def _evaluate_split(spark: SparkSession, split: DataFrame, out_dir: str, params: TrainParams,
                    initial: DataFrame | None = None) -> DataFrame:
    """Train on the train rows of ``split`` and compare the errors on the others with the item averages."""
    train_rows = split.where("is_train").drop("is_train")
    test_rows = split.where(~F.col("is_train")).drop("is_train")
    result = train_model(spark, train_rows, _out(out_dir, "state"), params, initial)
    preds = score_pairs(test_rows, result.model, params.k)
    base = baseline_predict(train_rows, test_rows)
    joined = preds.join(base.select("user_id", "movie_id", "baseline_prediction"),
                        ["user_id", "movie_id"])
    cmp = compare_models(joined).withColumnRenamed("n", "n_test")
    n_train = train_rows.count()
    out = cmp.select(F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "rmse_model",
                     "rmse_baseline", "improvement_pct", "model_better")
    return write_once(out, _out(out_dir, "evaluation"))


def tune_regularization(spark: SparkSession, root: str, out_dir: str, params: TrainParams = TrainParams(),
                        subset_params: SubsetParams = SubsetParams()) -> DataFrame:
    """Cross-validated error of each regularisation strength on the active subset, written under ``out_dir``."""
    s = write_once(active_subset(spark, root, subset_params), _out(out_dir, "subset"))
    errors = tuning.cross_validate(s, k=params.k, alpha=params.alpha, steps=params.steps, seed=params.seed)
    return write_once(errors, _out(out_dir, "errors"))


def saved_model(spark: SparkSession, root: str) -> FactorModel:
    return model_from_tables(tables.movie_factors(spark, root), tables.user_factors(spark, root))


def extend_saved_model(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Factors for the ids that the saved model lacks; the model with them is written under ``out_dir``."""
    model = saved_model(spark, root)
    new = write_once(fold_in.new_factors(shared_clean_ratings(spark, root), model), _out(out_dir, "new_rows"))
    _saved_once(spark, fold_in.extended_model(model, new), _out(out_dir, "model"))
    return new


def train_hybrid_model(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Train a model with genre factors on every valid rating.

    Under ``out_dir``, ``model`` can be loaded like any saved model and
    ``genre_factors`` holds the genres.  Returns the rows of both.
    """
    d = write_once(clean_ratings(spark, root), _out(out_dir, "ratings"))
    trained = hybrid.train_hybrid(d, tables.movies(spark, root), _out(out_dir, "state"))
    saved = _saved_once(spark, trained.model, _out(out_dir, "model"))
    genres = write_once(trained.genres, _out(out_dir, "genre_factors"))
    no_mean = F.lit(None).cast("double").alias("item_mean")
    return (saved.users.select(F.lit("user").alias("side"), F.col("user_id").cast("string").alias("id"), "factors", no_mean)
            .union(saved.movies.select(F.lit("movie"), F.col("movie_id").cast("string"), "factors", "item_mean"))
            .union(genres.select(F.lit("genre"), "genre", "factors", no_mean)))


def similar_movies(spark: SparkSession, root: str, n: int = recommend.DEFAULT_N) -> DataFrame:
    """The ``n`` most similar well-supported catalogue movies of each movie of the saved model."""
    movies = saved_model(spark, root).movies
    titles = tables.movies(spark, root).select("movie_id", "title")
    candidates = (movies.join(recommend.supported_movies(clean_ratings(spark, root)), "movie_id", "left_semi")
                  .join(titles, "movie_id", "left_semi"))
    found = neighbours.nearest_movies(movies, candidates, n)
    titles = titles.withColumnRenamed("movie_id", "similar_movie_id")
    return found.join(titles, "similar_movie_id").select("movie_id", "rank", "similar_movie_id", "title", "distance")


def shared_states(spark: SparkSession, root: str, moment: int = backtest.TRAINED_AT) -> DataFrame:
    """Current and earlier rating of every pair, written once for jobs that read them several times."""
    checkpoint_root(spark)
    return backtest.states_as_of(tables.ratings(spark, root), moment).checkpoint(eager=True)


def serve_recommendation_requests(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Answer every distinct logged request with titles and poster URLs and
    write each requesting user's top-rated history beside the answers."""
    requests = tables.rec_requests(spark, root)
    d = shared_clean_ratings(spark, root)
    movies = tables.movies(spark, root)
    model = saved_model(spark, root)
    answers = recommend.route_recommend(requests, d, movies, model)
    posters = poster_match(movies, tables.poster_hits(spark, root)).select("movie_id", "poster_url")
    served = answers.join(posters, "movie_id", "left").select(
        "request_id", "user_id", "method", "genres_used", "rank", "movie_id", "title",
        "predicted_rating", "poster_url")
    recommend.user_history(requests, d, movies).write.mode("errorifexists").parquet(
        _out(out_dir, "history"))
    served.write.mode("errorifexists").parquet(_out(out_dir, "answers"))
    return spark.read.parquet(_out(out_dir, "answers"))


def pseudonymize(spark: SparkSession, root: str, out_dir: str, seed: int = 42) -> DataFrame:
    """Write the user-to-display-name table as header CSV; returns it."""
    names = pseudonymize_users(tables.ratings(spark, root), tables.name_tokens(spark, root), seed)
    files.write_csv(names, _out(out_dir, "user_display_names.csv"))
    return files.read_csv_header(spark, _out(out_dir, "user_display_names.csv"),
                                 "user_id long, display_name string")


def recommend_all_users(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    d = shared_clean_ratings(spark, root)
    lists = recommend.recommend_all_users(d, tables.movies(spark, root), saved_model(spark, root))
    return write_once(lists, _out(out_dir, "recommendations"))


def explain_recommendations(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write every user's personalised list and give the reason for each movie in it."""
    d, movies, model = shared_clean_ratings(spark, root), tables.movies(spark, root), saved_model(spark, root)
    lists = write_once(recommend.recommend_all_users(d, movies, model), _out(out_dir, "lists"))
    return audit.explain_lists(lists, d, movies, model)


def recommendation_exposure(spark: SparkSession, root: str) -> DataFrame:
    """How the personalised lists of all users spread over the catalogue."""
    d, movies, model = shared_clean_ratings(spark, root), tables.movies(spark, root), saved_model(spark, root)
    return audit.exposure(recommend.recommend_all_users(d, movies, model), d, movies, model)


def quarantine(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the clean interaction table and, beside it, the quarantined rows."""
    raw = tables.ratings(spark, root)
    cleaning.interaction_table(raw).write.mode("errorifexists").parquet(_out(out_dir, "clean"))
    cleaning.quarantine_invalid_ratings(raw).write.mode("errorifexists").parquet(
        _out(out_dir, "quarantine"))
    return spark.read.parquet(_out(out_dir, "quarantine"))


def catalog_cleanup(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    catalog.catalog_cleanup(tables.movies(spark, root)).write.mode("errorifexists").parquet(
        _out(out_dir, "catalog"))
    return spark.read.parquet(_out(out_dir, "catalog"))


def export_id_lists(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Dense id positions, with ascending user and movie id lists as CSV."""
    ids = ranking.dense_id_index(clean_ratings(spark, root))
    ids.write.mode("errorifexists").parquet(_out(out_dir, "id_index"))
    ids = spark.read.parquet(_out(out_dir, "id_index"))
    files.write_csv(ids.where(F.col("side") == "user").select(F.col("id").alias("user_id"))
                    .orderBy("user_id"), _out(out_dir, "user_ids.csv"))
    files.write_csv(ids.where(F.col("side") == "movie").select(F.col("id").alias("movie_id"))
                    .orderBy("movie_id"), _out(out_dir, "movie_ids.csv"))
    return ids


def export_genre_matrix(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Long genre matrix, with the wide 0/1 form exported as header CSV."""
    movies = tables.movies(spark, root)
    vocab = catalog.vocabulary_list(movies)
    files.write_csv(catalog.genre_matrix_wide(movies, vocab), _out(out_dir, "genre_matrix.csv"))
    return catalog.genre_matrix(movies, vocab)


def catalogue_roundtrip(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the catalogue as header CSV and read it back."""
    files.write_csv(tables.movies(spark, root), _out(out_dir, "movies.csv"))
    return files.read_csv_header(spark, _out(out_dir, "movies.csv"))


def model_roundtrip(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    from reelrank.sources.model_store import load_model, model_rows
    save_model(saved_model(spark, root), _out(out_dir, "model"))
    return model_rows(load_model(spark, _out(out_dir, "model")))


def baseline_report(spark: SparkSession, root: str, out_dir: str, seed: int = 42) -> DataFrame:
    """Baseline predictions for the held-out rows of a seeded split of the
    active subset, with the baseline's RMSE written beside them."""
    s = active_subset(spark, root)
    split = ranking.train_test_split(s, 0.8, seed)
    split = write_once(split, _out(out_dir, "split"))
    preds = baseline_predict(split.where("is_train"), split.where(~F.col("is_train")))
    preds = write_once(preds, _out(out_dir, "baseline"))
    write_once(rmse(preds, "baseline_prediction"), _out(out_dir, "baseline_rmse"))
    return preds


def merge_new_ratings(spark: SparkSession, table_dir: str, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into the bucketed pair-keyed table in ``table_dir`` and return the table."""
    from reelrank.sources.buckets import merge_batch, read_buckets
    merge_batch(spark, table_dir, batch)
    return read_buckets(spark, table_dir)


# Equivalent SQL (DuckDB) of the served answers: routed lists with poster URLs.
def _served_answers_sql() -> str:
    from reelrank.operators.posters import POSTER_MATCH_CTE
    from reelrank.operators.recommend import _routing_sql
    return (_routing_sql(True) + ", " + POSTER_MATCH_CTE + """
SELECT a.request_id, a.user_id, a.method, a.genres_used, a.rank::INT AS rank, a.movie_id, m.title,
       a.predicted_rating, p.poster_url
FROM answers a JOIN movies m USING (movie_id) LEFT JOIN posters p USING (movie_id)""")


SERVED_ANSWERS_SQL = _served_answers_sql()
