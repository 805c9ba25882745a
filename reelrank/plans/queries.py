"""Named queries: each takes a session and the folder holding the input
tables and returns a DataFrame.  Queries that write outputs put them in a
fresh folder under the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import (audit, backtest, catalog, cleaning, evaluation, identity, pivot,
                                recommend, stats, subset)
from reelrank.operators.posters import poster_match as match_posters
from reelrank.plans import jobs
from reelrank.session import new_work_dir
from reelrank.sources import files, tables
from reelrank.sources.versioned import write_once
from reelrank.streaming import ingest, serve

# Steps of the resumed training run.
RESUME_STEPS = 20


def _d(spark: SparkSession, root: str) -> DataFrame:
    return jobs.clean_ratings(spark, root)


def _shared_d(spark: SparkSession, root: str) -> DataFrame:
    """The clean table, written once, for queries that read it several times."""
    return jobs.shared_clean_ratings(spark, root)


# Jobs -----------------------------------------------------------------------

def build_training_subset(spark: SparkSession, root: str) -> DataFrame:
    """Cut the active training subset from the raw feed and export it with its catalogue, genre
    matrix, id lists and profile; returns the written subset."""
    return jobs.build_training_subset(spark, root, new_work_dir(spark, "build_training_subset"))


def explore_ratings_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size and sparsity of the clean ratings, with the rating histogram, most-rated list and
    popularity baseline written beside it."""
    return jobs.explore_ratings_profile(spark, root, new_work_dir(spark, "explore_ratings_profile"))


def train_recommender_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the factor model on the active subset (1,500 full-batch steps) and save means, factors
    and the cost history."""
    return jobs.train_recommender_model(spark, root, new_work_dir(spark, "train_recommender_model"))


def holdout_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split of the active subset, training on the train part, and RMSE of the model
    against the item-average baseline on the test part."""
    return jobs.holdout_evaluate(spark, root, new_work_dir(spark, "holdout_evaluate"))


def holdout_evaluate_fixed_steps(spark: SparkSession, root: str) -> DataFrame:
    """The holdout comparison with a split and a start that any system can repeat."""
    return jobs.holdout_evaluate_fixed_steps(spark, root, new_work_dir(spark, "holdout_evaluate_fixed_steps"))


def tune_regularization(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated error of each regularisation strength, and the best one for the next training."""
    return jobs.tune_regularization(spark, root, new_work_dir(spark, "tune_regularization"))


def extend_saved_model(spark: SparkSession, root: str) -> DataFrame:
    """Factors for users and movies that arrived after training, written with the saved rows as a model."""
    return jobs.extend_saved_model(spark, root, new_work_dir(spark, "extend_saved_model"))


def train_hybrid_model(spark: SparkSession, root: str) -> DataFrame:
    """Factors of users, movies and genres, so that movies with few or no ratings get personal predictions too."""
    return jobs.train_hybrid_model(spark, root, new_work_dir(spark, "train_hybrid_model"))


def cold_start_recommend(spark: SparkSession, root: str) -> DataFrame:
    """Answer every distinct request from the saved model for users with at least five ratings,
    else from the popularity list."""
    return recommend.cold_start_recommend(tables.rec_requests(spark, root), _shared_d(spark, root),
                                          tables.movies(spark, root), jobs.saved_model(spark, root))


def serve_recommendation_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answer every distinct request with three-way routing, titles and poster URLs, writing each
    requester's top-rated history beside the answers."""
    return jobs.serve_recommendation_requests(spark, root,
                                              new_work_dir(spark, "serve_recommendation_requests"))


def pseudonymize_users(spark: SparkSession, root: str) -> DataFrame:
    """Give every user a distinct 'First Last' display name from the name pools and write the table
    as header CSV."""
    return jobs.pseudonymize(spark, root, new_work_dir(spark, "pseudonymize_users"))


def recommend_all_users(spark: SparkSession, root: str) -> DataFrame:
    """Top-5 personalised lists for every user with at least five ratings, written as one table."""
    return jobs.recommend_all_users(spark, root, new_work_dir(spark, "recommend_all_users"))


def quarantine_invalid_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Unusable raw rating rows with the reason, written beside the clean table."""
    return jobs.quarantine(spark, root, new_work_dir(spark, "quarantine_invalid_ratings"))


def catalog_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Search title, year and clean genre list of every catalogue movie, written as a table."""
    return jobs.catalog_cleanup(spark, root, new_work_dir(spark, "catalog_cleanup"))


def write_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the catalogue as header CSV and read it back."""
    return jobs.catalogue_roundtrip(spark, root, new_work_dir(spark, "write_csv"))


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save the factor model as id-keyed tables and load it back."""
    return jobs.model_roundtrip(spark, root, new_work_dir(spark, "model_roundtrip"))


def dense_id_index(spark: SparkSession, root: str) -> DataFrame:
    """Dense ascending positions of user and movie ids, with the id lists written as CSV."""
    return jobs.export_id_lists(spark, root, new_work_dir(spark, "dense_id_index"))


def genre_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Long multi-hot genre table of the catalogue, with the wide form written as header CSV."""
    return jobs.export_genre_matrix(spark, root, new_work_dir(spark, "genre_matrix"))


def baseline_predict(spark: SparkSession, root: str) -> DataFrame:
    """Item-average predictions for the held-out rows of a seeded split of the active subset, with
    their RMSE written beside them."""
    return jobs.baseline_report(spark, root, new_work_dir(spark, "baseline_predict"))


# Sources --------------------------------------------------------------------

def read_ratings_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The raw ratings table with its declared schema."""
    return files.read_ratings_parquet(spark, tables.table_path(root, "movie_ratings"))


# Cleaning and subsetting ----------------------------------------------------

def canonical_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw ratings renamed to (user_id, item_id, rating, ts)."""
    return cleaning.canonical_columns(tables.ratings(spark, root))


def interaction_table(spark: SparkSession, root: str) -> DataFrame:
    """One clean rating per user and movie."""
    return _d(spark, root)


def validate_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality report of the raw ratings feed."""
    return cleaning.validate_ratings(tables.ratings(spark, root), tables.movies(spark, root))


def min_item_support(spark: SparkSession, root: str) -> DataFrame:
    """Clean ratings of movies with at least 100 ratings."""
    return subset.min_item_support(_d(spark, root))


def min_user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Clean ratings of users with at least 50 ratings."""
    return subset.min_user_activity(_d(spark, root))


def cap_top_users(spark: SparkSession, root: str) -> DataFrame:
    """Clean ratings of the 8,000 most active users."""
    return subset.cap_top_users(_d(spark, root))


def cap_top_items(spark: SparkSession, root: str) -> DataFrame:
    """Clean ratings of the 4,000 most rated movies."""
    return subset.cap_top_items(_d(spark, root))


def active_subset(spark: SparkSession, root: str) -> DataFrame:
    """The active training subset: the four cuts in order, once each."""
    return jobs.active_subset(spark, root)


def rating_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled rating row and 0/1 mask of every movie of the active subset; the user ids behind
    the array positions are written beside it."""
    s = jobs.active_subset(spark, root)
    positions = write_once(pivot.user_positions(s), f"{new_work_dir(spark, 'rating_pivot')}/user_positions")
    return pivot.rating_pivot(s, positions)


def sparse_users(spark: SparkSession, root: str) -> DataFrame:
    """Users with one to four clean ratings."""
    return subset.sparse_users(_d(spark, root))


# Statistics -----------------------------------------------------------------

def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row and distinct-id counts of the raw feed and of the active subset."""
    return stats.dataset_profile(tables.ratings(spark, root), jobs.active_subset(spark, root))


def sparsity(spark: SparkSession, root: str) -> DataFrame:
    """Sparsity and dense matrix size of the active subset."""
    return stats.sparsity(jobs.active_subset(spark, root))


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Clean ratings per rating value."""
    return stats.rating_histogram(_d(spark, root))


def item_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and count of clean ratings per movie."""
    return stats.item_stats(_d(spark, root))


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Clean rating count of every requesting user."""
    return stats.user_activity(tables.rec_requests(spark, root), _d(spark, root))


def per_user_stats(spark: SparkSession, root: str) -> DataFrame:
    """Clean rating count, mean rating and latest rating time of every user."""
    return stats.per_user_stats(_d(spark, root))


def approx_dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact row count with approximate distinct user and movie counts of the raw feed."""
    return stats.approx_dataset_profile(tables.ratings(spark, root))


def approx_most_rated(spark: SparkSession, root: str) -> DataFrame:
    """Approximate ten most-rated movies of the raw feed."""
    return stats.approx_most_rated(tables.ratings(spark, root))


def most_rated(spark: SparkSession, root: str) -> DataFrame:
    """The ten most-rated movies with titles."""
    return jobs.most_rated(_d(spark, root), tables.movies(spark, root))


# Catalogue ------------------------------------------------------------------

def attach_titles(spark: SparkSession, root: str) -> DataFrame:
    """Clean ratings with catalogue titles."""
    return catalog.attach_titles(_d(spark, root), tables.movies(spark, root)).select(
        "user_id", "movie_id", "rating", "title")


def restrict_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows of movies left in the active subset."""
    return catalog.restrict_catalog(tables.movies(spark, root), jobs.active_subset(spark, root))


def normalize_titles(spark: SparkSession, root: str) -> DataFrame:
    """Search title and year of every catalogue movie."""
    return catalog.normalize_titles(tables.movies(spark, root))


def split_genres(spark: SparkSession, root: str) -> DataFrame:
    """One row per genre part of every catalogue movie."""
    return catalog.split_genres(tables.movies(spark, root))


def genre_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct catalogue genres with their positions."""
    return catalog.genre_vocabulary(tables.movies(spark, root))


def genre_match(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue movies matching each genre selection of the request log."""
    return catalog.genre_match(catalog.request_genre_sets(tables.rec_requests(spark, root)),
                               tables.movies(spark, root))


def poster_match(spark: SparkSession, root: str) -> DataFrame:
    """Poster of every catalogue movie from the search index."""
    return match_posters(tables.movies(spark, root), tables.poster_hits(spark, root))


# Ranking and identity -------------------------------------------------------


def resolve_display_names(spark: SparkSession, root: str) -> DataFrame:
    """Display name and name rank of every requesting user."""
    names = identity.pseudonymize_users(tables.ratings(spark, root), tables.name_tokens(spark, root))
    return identity.resolve_display_names(tables.rec_requests(spark, root), names)


# Recommenders ---------------------------------------------------------------

def popularity_recommend(spark: SparkSession, root: str) -> DataFrame:
    """Top five movies by mean rating among those with at least 20 ratings."""
    return recommend.popularity_recommend(_d(spark, root), tables.movies(spark, root))


def popularity_excluding(spark: SparkSession, root: str) -> DataFrame:
    """Popularity list of each sparse user without the movies they rated."""
    return recommend.popularity_excluding(_shared_d(spark, root), tables.movies(spark, root))


def genre_recommend(spark: SparkSession, root: str) -> DataFrame:
    """Best-rated matching movies for each genre selection of the request log."""
    return recommend.genre_recommend(tables.rec_requests(spark, root), _shared_d(spark, root),
                                     tables.movies(spark, root))


def user_history(spark: SparkSession, root: str) -> DataFrame:
    """Five highest-rated movies of every requesting user."""
    return recommend.user_history(tables.rec_requests(spark, root), _d(spark, root),
                                  tables.movies(spark, root))


def eligible_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Supported movies each requesting user has not rated."""
    return recommend.eligible_candidates(tables.rec_requests(spark, root), _shared_d(spark, root))


def personalized_recommend(spark: SparkSession, root: str) -> DataFrame:
    """Top five unrated, supported movies of every requesting user by the saved model."""
    return recommend.personalized_recommend(tables.rec_requests(spark, root), _shared_d(spark, root),
                                            tables.movies(spark, root), jobs.saved_model(spark, root))


def route_recommend(spark: SparkSession, root: str) -> DataFrame:
    """Three-way routed lists for every distinct request."""
    return recommend.route_recommend(tables.rec_requests(spark, root), _shared_d(spark, root),
                                     tables.movies(spark, root), jobs.saved_model(spark, root))


def cold_start_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests served by each route."""
    return recommend.cold_start_coverage(tables.rec_requests(spark, root), _d(spark, root))


# Model ----------------------------------------------------------------------


def score_all(spark: SparkSession, root: str) -> DataFrame:
    """Saved-model score of every movie for every requesting user."""
    return recommend.score_all(tables.rec_requests(spark, root), _shared_d(spark, root), jobs.saved_model(spark, root))


def score_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Saved-model score of every observed pair."""
    return evaluation.score_pairs(_d(spark, root), jobs.saved_model(spark, root))


def rmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of the saved model over the clean ratings."""
    return evaluation.rmse(evaluation.score_pairs(_d(spark, root), jobs.saved_model(spark, root)))


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Saved model against each movie's mean over the clean ratings."""
    return evaluation.compare_with_item_means(_shared_d(spark, root), jobs.saved_model(spark, root))


def backtest_saved_model(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the saved model and of earlier movie means on the ratings since its training, by period."""
    return backtest.error_by_period(jobs.shared_states(spark, root), jobs.saved_model(spark, root))


def evaluate_top_lists(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of the model's and the popularity lists by what users liked after training."""
    return backtest.top_list_quality(jobs.shared_states(spark, root), jobs.saved_model(spark, root))


def similar_movies(spark: SparkSession, root: str) -> DataFrame:
    """Five most similar well-supported movies of every movie of the saved model."""
    return jobs.similar_movies(spark, root)


# Audits ---------------------------------------------------------------------

def explain_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Every movie of every personalised list with the liked movie that is most similar to it."""
    return jobs.explain_recommendations(spark, root, new_work_dir(spark, "explain_recommendations"))


def recommendation_exposure(spark: SparkSession, root: str) -> DataFrame:
    """In how many lists each catalogue movie stands, and in how many it could."""
    return jobs.recommendation_exposure(spark, root)


def unfilled_requests(spark: SparkSession, root: str) -> DataFrame:
    """Logged requests that got fewer movies than they asked for, with what explains it."""
    return audit.unfilled_requests(tables.rec_requests(spark, root), _shared_d(spark, root),
                                   tables.movies(spark, root), jobs.saved_model(spark, root))


# Streaming ------------------------------------------------------------------

def _ingested(spark: SparkSession, root: str, name: str) -> ingest.IngestPaths:
    paths = ingest.IngestPaths(new_work_dir(spark, name))
    ingest.run_ingest(spark, tables.stream_source(root, "movie_ratings"), paths)
    return paths


def ingest_ratings_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed into the pair-keyed table and return it."""
    return ingest.read_table(spark, _ingested(spark, root, "ingest_ratings_stream"))


def stream_item_stats(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed into the pair-keyed table and return the current movie statistics."""
    return ingest.item_stats_view(spark, _ingested(spark, root, "stream_item_stats"))


def stream_popularity_recommend(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed and return the current popularity list."""
    paths = _ingested(spark, root, "stream_popularity_recommend")
    return ingest.popularity_view(spark, paths, tables.movies(spark, root))


def stream_sparse_users(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed and return the users who still have fewer than five ratings."""
    return ingest.sparse_users_view(spark, _ingested(spark, root, "stream_sparse_users"))


def stream_serve_requests(spark: SparkSession, root: str) -> DataFrame:
    """Stream the request log and return each request's answer, given once."""
    out = new_work_dir(spark, "stream_serve_requests")
    serve.serve_requests(spark, tables.stream_source(root, "rec_requests"), out, _shared_d(spark, root),
                         tables.movies(spark, root), jobs.saved_model(spark, root))
    return serve.read_answers(spark, out)
