"""Top-N recommenders: popularity, genre, personalised, history and routing.

Ranked lists carry a 1-based ``rank`` fixed before the catalogue-title join,
so a movie missing from the catalogue shortens its list instead of being
replaced.  Ties rank by ascending movie id.  Per-request lists reuse one
list per user, genre selection or the global popularity list, joined back
on (key, rank), so no request is scored twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.genres import genre_selection
from reelrank.functions.vectors import element
from reelrank.operators.catalog import GENRE_SETS_CTE, genre_match, request_genre_sets
from reelrank.operators.cleaning import CLEAN_RATINGS_CTE
from reelrank.operators.scoring import all_pairs, best_movies, unrated_pairs
from reelrank.operators.stats import item_stats, user_activity
from reelrank.operators.subset import MIN_RATINGS_THRESHOLD, sparse_users
from reelrank.session import checkpoint_root
from reelrank.sources.model_store import FactorModel

DEFAULT_N = 5
POPULARITY_MIN_RATINGS = 20
GENRE_MIN_RATINGS = 50
CANDIDATE_MIN_RATINGS = 20
NUM_FACTORS = 15

PERSONALIZED, GENRE, POPULARITY = "personalized", "genre", "popularity"

def _by_mean() -> list:
    return [F.desc("mean_rating"), F.asc("movie_id")]


def with_titles(ranked: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner title join after ranking: uncatalogued movies drop out."""
    return ranked.join(movies.select("movie_id", "title"), "movie_id", "inner")


def popularity_list(ratings: DataFrame, n: int, min_ratings: int = POPULARITY_MIN_RATINGS,
                    stats: DataFrame | None = None) -> DataFrame:
    """The n best movies by mean rating among those with at least
    ``min_ratings`` ratings: (rank, movie_id, mean_rating, num_ratings).
    The list has at most n rows, so ranking it in one task is bounded."""
    stats = stats if stats is not None else item_stats(ratings)
    top = (stats.where(F.col("num_ratings") >= min_ratings)
           .orderBy(*_by_mean()).limit(n))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*_by_mean())).cast("int"))


def popularity_recommend(ratings: DataFrame, movies: DataFrame, n: int = DEFAULT_N,
                         min_ratings: int = POPULARITY_MIN_RATINGS) -> DataFrame:
    """Cold-start list: top n by mean rating among well-rated movies."""
    return with_titles(popularity_list(ratings, n, min_ratings), movies).select(
        "rank", "movie_id", "title", "mean_rating", "num_ratings")


def popularity_excluding(ratings: DataFrame, movies: DataFrame, n: int = DEFAULT_N,
                         min_ratings: int = POPULARITY_MIN_RATINGS,
                         threshold: int = MIN_RATINGS_THRESHOLD) -> DataFrame:
    """For each sparse user, the popularity list without the movies they rated.

    A sparse user rated at most ``threshold - 1`` movies, so the global list
    at depth ``n + threshold - 1`` holds every answer.  Users are expanded
    to those positions and equi-joined to the list, rated movies are
    anti-joined away, and the first n remaining positions are kept.
    """
    depth = n + threshold - 1
    users = sparse_users(ratings, threshold).select("user_id")
    cands = popularity_list(ratings, depth, min_ratings).withColumnRenamed("rank", "_pos")
    expanded = users.select("user_id", F.explode(F.sequence(F.lit(1), F.lit(depth))).alias("_pos"))
    pairs = (expanded.join(F.broadcast(cands), "_pos")
             .join(ratings.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti"))
    w = Window.partitionBy("user_id").orderBy("_pos")
    ranked = pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return with_titles(ranked, movies).select(
        "user_id", "rank", "movie_id", "title", "mean_rating", "num_ratings")


def genre_lists(genre_sets: DataFrame, ratings: DataFrame, movies: DataFrame, n: int,
                min_ratings: int = GENRE_MIN_RATINGS,
                fallback_min_ratings: int = POPULARITY_MIN_RATINGS,
                item_table: DataFrame | None = None) -> DataFrame:
    """Ranked (genre_set, rank, movie_id, mean_rating, num_ratings) lists.

    Per selection: matching movies with a rating; if any reaches
    ``min_ratings`` only those are kept, else all of them (no top-up).  An
    empty selection gets the popularity list.

    Movies are ranked once per genre.  The n best of a selection are among
    the n best of its genres, so only those meet the selections.
    """
    sets = genre_sets.select("genre_set").distinct()
    members = sets.select("genre_set", F.explode("genre_set").alias("genre"))
    per_movie = item_table if item_table is not None else item_stats(ratings)
    matches = genre_match(members.select(F.array("genre").alias("genre_set")).distinct(), movies)
    by_genre = Window.partitionBy("genre", "supported").orderBy(*_by_mean())
    best = (matches.join(per_movie, "movie_id")
            .select(F.col("genre_set")[0].alias("genre"), "movie_id", "mean_rating", "num_ratings",
                    (F.col("num_ratings") >= min_ratings).alias("supported"))
            .withColumn("_pos", F.row_number().over(by_genre)).where(F.col("_pos") <= n))
    found = (members.join(best, "genre").drop("genre", "_pos").distinct()
             .withColumn("_any", F.max("supported").over(Window.partitionBy("genre_set")))
             .where(F.col("supported") == F.col("_any")))
    w = Window.partitionBy("genre_set").orderBy(*_by_mean())
    ranked = (found.withColumn("rank", F.row_number().over(w).cast("int"))
              .where(F.col("rank") <= n)
              .select("genre_set", "rank", "movie_id", "mean_rating", "num_ratings"))
    empty = sets.where(F.size("genre_set") == 0).select(
        "genre_set", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("rank"))
    fallback = empty.join(F.broadcast(popularity_list(ratings, n, fallback_min_ratings, per_movie)),
                          "rank")
    return ranked.unionByName(fallback.select(*ranked.columns))


def genre_recommend(requests: DataFrame, ratings: DataFrame, movies: DataFrame,
                    n: int = DEFAULT_N, min_ratings: int = GENRE_MIN_RATINGS) -> DataFrame:
    """Best-rated matching movies for each genre selection of the request log."""
    lists = genre_lists(request_genre_sets(requests), ratings, movies, n, min_ratings)
    return with_titles(lists, movies).select(
        "genre_set", "rank", "movie_id", "title", "mean_rating", "num_ratings")


def user_history(requests: DataFrame, ratings: DataFrame, movies: DataFrame,
                 n: int = DEFAULT_N) -> DataFrame:
    """Each requesting user's n highest-rated movies (not the most recent).

    The per-user limit is applied partially before the shuffle, so a user
    with very many ratings sends only n rows per task."""
    users = requests.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    mine = ratings.join(users, "user_id", "left_semi")
    w = Window.partitionBy("user_id").orderBy(F.desc("rating"), F.asc("movie_id"))
    ranked = mine.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return with_titles(ranked, movies).select("user_id", "rank", "movie_id", "title", "rating")


def supported_movies(ratings: DataFrame, min_ratings: int = CANDIDATE_MIN_RATINGS,
                     stats: DataFrame | None = None) -> DataFrame:
    stats = stats if stats is not None else item_stats(ratings)
    return stats.where(F.col("num_ratings") >= min_ratings).select("movie_id")


def candidate_items(ratings: DataFrame, model: FactorModel,
                    min_ratings: int = CANDIDATE_MIN_RATINGS,
                    stats: DataFrame | None = None) -> DataFrame:
    """Well-supported movies with their saved factors and mean (may be null)."""
    return supported_movies(ratings, min_ratings, stats).join(
        model.movies.select("movie_id", "item_mean", "factors"), "movie_id", "left")


def requesting_users(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct non-null request users that have ratings."""
    users = requests.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return users.join(ratings.select("user_id"), "user_id", "left_semi")


def eligible_candidates(requests: DataFrame, ratings: DataFrame,
                        min_ratings: int = CANDIDATE_MIN_RATINGS) -> DataFrame:
    """(user, movie) for every requesting user and supported movie they did
    not rate."""
    return unrated_pairs(requesting_users(requests, ratings), supported_movies(ratings, min_ratings), ratings)


def score_all(requests: DataFrame, ratings: DataFrame, model: FactorModel, k: int = NUM_FACTORS) -> DataFrame:
    """Model score of every rated movie for every requesting user, rated by them or not."""
    # Factors are taken out of their arrays once per user and movie, not once per pair.
    def columns(name: str) -> list:
        return [element(F.col("factors"), j).alias(f"{name}{j}") for j in range(k)]

    users = requesting_users(requests, ratings).join(model.users, "user_id", "left").select("user_id", *columns("t"))
    movies = ratings.select("movie_id").distinct().join(model.movies, "movie_id", "left").select(
        "movie_id", F.coalesce("item_mean", F.lit(0.0)).alias("item_mean"), *columns("x"))
    score = reduce(lambda a, b: a + b, [F.col(f"x{j}") * F.col(f"t{j}") for j in range(k)]) + F.col("item_mean")
    return all_pairs(users, movies).select("user_id", "movie_id", score.alias("predicted_rating"))


def personalized_lists(users: DataFrame, ratings: DataFrame, model: FactorModel, n: int,
                       k: int = NUM_FACTORS, min_ratings: int = CANDIDATE_MIN_RATINGS,
                       stats: DataFrame | None = None) -> DataFrame:
    """(user_id, rank, movie_id, predicted_rating): top n unrated, supported
    movies by the model score x_m . t_u + item_mean (unclipped)."""
    return best_movies(users, model.users, candidate_items(ratings, model, min_ratings, stats),
                       ratings, k=k, n=n)


def personalized_recommend(requests: DataFrame, ratings: DataFrame, movies: DataFrame,
                           model: FactorModel, n: int = DEFAULT_N, k: int = NUM_FACTORS) -> DataFrame:
    lists = personalized_lists(requesting_users(requests, ratings), ratings, model, n, k)
    return with_titles(lists, movies).select("user_id", "rank", "movie_id", "title",
                                             "predicted_rating")


def recommend_all_users(ratings: DataFrame, movies: DataFrame, model: FactorModel,
                        n: int = DEFAULT_N, k: int = NUM_FACTORS,
                        threshold: int = MIN_RATINGS_THRESHOLD) -> DataFrame:
    """Top-n personalised lists for every user with at least ``threshold`` ratings."""
    users = (ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= threshold).select("user_id"))
    lists = personalized_lists(users, ratings, model, n, k)
    return with_titles(lists, movies).select("user_id", "rank", "movie_id", "title",
                                             "predicted_rating")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (retries repeat the whole row)."""
    return requests.dropDuplicates(["request_id"])


def route_requests(requests: DataFrame, ratings: DataFrame, use_genres: bool = True,
                   default_n: int = DEFAULT_N,
                   threshold: int = MIN_RATINGS_THRESHOLD) -> DataFrame:
    """Assign each distinct request its route and list length.

    A known user with at least ``threshold`` ratings is personalised; with
    ``use_genres``, an anonymous request with a non-empty genre selection is
    routed by genre; everything else gets the popularity list.
    """
    reqs = distinct_requests(requests)
    activity = user_activity(reqs.select("user_id"), ratings)
    sel = genre_selection(F.col("genres"))
    routed = (reqs.join(activity, "user_id", "left")
              .withColumn("n", F.coalesce(F.col("n_recs"), F.lit(default_n)).cast("int"))
              .withColumn("genre_set", F.when(F.col("user_id").isNull() & F.col("genres").isNotNull(), sel)))
    method = F.when(F.col("user_id").isNotNull() & (F.coalesce("n_ratings", F.lit(0)) >= threshold),
                    F.lit(PERSONALIZED))
    if use_genres:
        method = method.when(F.col("user_id").isNull() & (F.coalesce(F.size("genre_set"), F.lit(0)) > 0),
                             F.lit(GENRE))
    method = method.otherwise(F.lit(POPULARITY))
    return routed.select("request_id", "user_id", "n", "genre_set", method.alias("method"))


def cold_start_coverage(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Number of distinct requests served by each route."""
    return (route_requests(requests, ratings).groupBy("method")
            .agg(F.count(F.lit(1)).alias("n_requests")))


def list_depth(requests: DataFrame, default_n: int = DEFAULT_N) -> int:
    """Longest list any request asks for (one small aggregate)."""
    deepest = requests.agg(F.max(F.coalesce(F.col("n_recs"), F.lit(default_n)))).collect()[0][0]
    return int(deepest or default_n)


def ranked_answers(routed: DataFrame, ratings: DataFrame, movies: DataFrame,
                   model: FactorModel, depth: int, k: int = NUM_FACTORS,
                   stats: DataFrame | None = None) -> DataFrame:
    """Lists for routed requests before titles are attached: (request_id, user_id,
    method, genres_used, rank, movie_id, predicted_rating).  Each user, genre selection
    and the popularity list is ranked once at ``depth`` and cut per request.
    The per-movie statistics feed all three routes, so they are computed
    once and checkpointed (one row per movie), unless the caller has them."""
    checkpoint_root(ratings.sparkSession)
    stats = stats if stats is not None else item_stats(ratings).checkpoint(eager=True)
    # Every route reads the routed requests; write them once.
    routed = routed.checkpoint(eager=True)
    pers_req = routed.where(F.col("method") == PERSONALIZED)
    pers = personalized_lists(pers_req.select("user_id").distinct(), ratings, model, depth, k,
                              stats=stats)
    pers_rows = (pers_req.join(pers, "user_id").where(F.col("rank") <= F.col("n"))
                 .select("request_id", "user_id", "method",
                         F.lit(None).cast("array<string>").alias("genres_used"),
                         "rank", "movie_id", "predicted_rating"))
    genre_req = routed.where(F.col("method") == GENRE)
    glists = genre_lists(genre_req.select("genre_set"), ratings, movies, depth, item_table=stats)
    genre_rows = (genre_req.join(glists, "genre_set").where(F.col("rank") <= F.col("n"))
                  .select("request_id", "user_id", "method", F.col("genre_set").alias("genres_used"),
                          "rank", "movie_id", F.col("mean_rating").alias("predicted_rating")))
    # sequence(1, n) counts down for n < 1, so such requests are left out.
    pop_req = routed.where((F.col("method") == POPULARITY) & (F.col("n") >= 1)).select(
        "request_id", "user_id", "method", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("rank"))
    pop_rows = (pop_req.join(F.broadcast(popularity_list(ratings, depth, stats=stats)), "rank")
                .select("request_id", "user_id", "method",
                        F.lit(None).cast("array<string>").alias("genres_used"),
                        "rank", "movie_id", F.col("mean_rating").alias("predicted_rating")))
    return pers_rows.unionByName(genre_rows).unionByName(pop_rows)


def answer_requests(routed: DataFrame, ratings: DataFrame, movies: DataFrame,
                    model: FactorModel, depth: int, k: int = NUM_FACTORS,
                    stats: DataFrame | None = None) -> DataFrame:
    """The ranked answers with titles; movies missing from the catalogue drop out."""
    return with_titles(ranked_answers(routed, ratings, movies, model, depth, k, stats), movies).select(
        "request_id", "user_id", "method", "genres_used", "rank", "movie_id", "title",
        "predicted_rating")


def route_recommend(requests: DataFrame, ratings: DataFrame, movies: DataFrame,
                    model: FactorModel, k: int = NUM_FACTORS) -> DataFrame:
    """Three-way routing of every distinct request, with a method label."""
    return answer_requests(route_requests(requests, ratings), ratings, movies, model,
                           list_depth(requests), k)


def cold_start_recommend(requests: DataFrame, ratings: DataFrame, movies: DataFrame,
                         model: FactorModel, k: int = NUM_FACTORS) -> DataFrame:
    """Two-way routing: personalised for users with enough ratings, else the
    popularity list; genres are ignored."""
    answered = answer_requests(route_requests(requests, ratings, use_genres=False),
                               ratings, movies, model, list_depth(requests), k)
    return answered.select("request_id", "user_id", "rank", "movie_id", "title",
                           "predicted_rating", "method")


# Equivalent SQL (DuckDB).  Lists rank before the title join, ties by movie id.
_STATS_CTE = """st AS (SELECT movie_id, avg(rating) AS mean_rating, count(*) AS num_ratings
                  FROM d GROUP BY movie_id)"""


def _popularity_cte(depth: str) -> str:
    return f"""pop AS (SELECT movie_id, mean_rating, num_ratings,
                    row_number() OVER (ORDER BY mean_rating DESC, movie_id) AS rank
             FROM st WHERE num_ratings >= 20 QUALIFY rank <= {depth})"""


POPULARITY_LIST_SQL = ("WITH " + CLEAN_RATINGS_CTE + ", " + _STATS_CTE + ", " + _popularity_cte("5")
                       + """
SELECT rank::INT AS rank, movie_id, title, mean_rating, num_ratings
FROM pop JOIN movies USING (movie_id)""")

POPULARITY_EXCLUDING_RATED_SQL = "WITH " + CLEAN_RATINGS_CTE + ", " + _STATS_CTE + """,
sparse AS (SELECT user_id FROM d GROUP BY user_id HAVING count(*) < 5),
cand AS (SELECT u.user_id, st.movie_id, st.mean_rating, st.num_ratings
         FROM sparse u CROSS JOIN st
         WHERE st.num_ratings >= 20 AND NOT EXISTS
           (SELECT 1 FROM d WHERE d.user_id = u.user_id AND d.movie_id = st.movie_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mean_rating DESC, movie_id)
                  AS rank FROM cand QUALIFY rank <= 5)
SELECT user_id, rank::INT AS rank, movie_id, title, mean_rating, num_ratings
FROM ranked JOIN movies USING (movie_id)"""

USER_TOP_RATED_SQL = "WITH " + CLEAN_RATINGS_CTE + """,
users AS (SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL),
ranked AS (SELECT d.*, row_number() OVER (PARTITION BY d.user_id ORDER BY rating DESC, movie_id)
                  AS rank FROM d JOIN users USING (user_id) QUALIFY rank <= 5)
SELECT user_id, rank::INT AS rank, movie_id, title, rating FROM ranked JOIN movies USING (movie_id)"""


def _genre_lists_cte(depth: str) -> str:
    return f"""ms AS (SELECT m.genre_set, st.* FROM matches m JOIN st USING (movie_id)
           WHERE len(m.genre_set) > 0),
mx AS (SELECT genre_set, max(num_ratings) AS top FROM ms GROUP BY genre_set),
kept AS (SELECT ms.* FROM ms JOIN mx USING (genre_set) WHERE num_ratings >= 50 OR top < 50),
granked AS (SELECT genre_set, movie_id, mean_rating, num_ratings,
                   row_number() OVER (PARTITION BY genre_set ORDER BY mean_rating DESC, movie_id)
                   AS rank FROM kept QUALIFY rank <= {depth}),
glists AS (SELECT genre_set, rank, movie_id, mean_rating, num_ratings FROM granked
           UNION ALL
           SELECT s.genre_set, p.rank, p.movie_id, p.mean_rating, p.num_ratings
           FROM sets s CROSS JOIN pop p WHERE len(s.genre_set) = 0)"""


GENRE_LISTS_SQL = ("WITH " + CLEAN_RATINGS_CTE + ", " + _STATS_CTE + ", " + GENRE_SETS_CTE + ", "
                   + _popularity_cte("5") + ", " + _genre_lists_cte("5") + """
SELECT genre_set, rank::INT AS rank, movie_id, title, mean_rating, num_ratings
FROM glists JOIN movies USING (movie_id)""")

ELIGIBLE_PAIRS_SQL = "WITH " + CLEAN_RATINGS_CTE + """,
users AS (SELECT DISTINCT user_id FROM rec_requests
          WHERE user_id IS NOT NULL AND user_id IN (SELECT user_id FROM d)),
sup AS (SELECT movie_id FROM d GROUP BY movie_id HAVING count(*) >= 20)
SELECT u.user_id, s.movie_id FROM users u CROSS JOIN sup s
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.user_id = u.user_id AND d.movie_id = s.movie_id)"""


def _personal_cte(users_sql: str, depth: str) -> str:
    return f"""pusers AS ({users_sql}),
sup AS (SELECT movie_id FROM d GROUP BY movie_id HAVING count(*) >= 20),
cand AS (SELECT u.user_id, s.movie_id,
                coalesce(list_dot_product(uf.factors, mf.factors), 0) + coalesce(mf.item_mean, 0)
                  AS score
         FROM pusers u CROSS JOIN sup s
         LEFT JOIN user_factors uf ON uf.user_id = u.user_id
         LEFT JOIN movie_factors mf ON mf.movie_id = s.movie_id
         WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.user_id = u.user_id AND d.movie_id = s.movie_id)),
plists AS (SELECT user_id, movie_id, score,
                  row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank
           FROM cand QUALIFY rank <= {depth})"""


_REQUESTING_USERS = """SELECT DISTINCT user_id FROM rec_requests
                       WHERE user_id IS NOT NULL AND user_id IN (SELECT user_id FROM d)"""

PERSONALIZED_LISTS_SQL = ("WITH " + CLEAN_RATINGS_CTE + ", " + _personal_cte(_REQUESTING_USERS, "5")
                          + """
SELECT user_id, rank::INT AS rank, movie_id, title, score AS predicted_rating
FROM plists JOIN movies USING (movie_id)""")

ALL_USER_LISTS_SQL = ("WITH " + CLEAN_RATINGS_CTE + ", "
                      + _personal_cte("SELECT user_id FROM d GROUP BY user_id HAVING count(*) >= 5",
                                      "5") + """
SELECT user_id, rank::INT AS rank, movie_id, title, score AS predicted_rating
FROM plists JOIN movies USING (movie_id)""")


def _routing_sql(use_genres: bool) -> str:
    genre_route = ("WHEN r.user_id IS NULL AND len(list_filter(string_split(r.genres, '|'), "
                   "lambda x: x <> '')) > 0 THEN 'genre' ") if use_genres else ""
    return ("WITH " + CLEAN_RATINGS_CTE + ", " + _STATS_CTE + ", " + GENRE_SETS_CTE + """,
req AS (SELECT request_id, any_value(user_id) AS user_id, any_value(genres) AS genres,
               coalesce(any_value(n_recs), 5) AS n
        FROM rec_requests GROUP BY request_id),
act AS (SELECT user_id, count(*) AS c FROM d GROUP BY user_id),
routed AS (SELECT r.request_id, r.user_id, r.n,
                  list_sort(list_distinct(list_filter(string_split(r.genres, '|'), lambda x: x <> '')))
                    AS genre_set,
                  CASE WHEN r.user_id IS NOT NULL AND coalesce(a.c, 0) >= 5 THEN 'personalized'
                       """ + genre_route + """ELSE 'popularity' END AS method
           FROM req r LEFT JOIN act a ON a.user_id = r.user_id), """
            + _popularity_cte("(SELECT max(n) FROM routed)") + ", "
            + _genre_lists_cte("(SELECT max(n) FROM routed)") + ", "
            + _personal_cte("SELECT DISTINCT user_id FROM routed WHERE method = 'personalized'",
                            "(SELECT max(n) FROM routed)") + """,
answers AS (
  SELECT r.request_id, r.user_id, r.method, NULL::VARCHAR[] AS genres_used, p.rank, p.movie_id,
         p.score AS predicted_rating
  FROM routed r JOIN plists p ON p.user_id = r.user_id
  WHERE r.method = 'personalized' AND p.rank <= r.n
  UNION ALL
  SELECT r.request_id, r.user_id, r.method, r.genre_set, g.rank, g.movie_id, g.mean_rating
  FROM routed r JOIN glists g ON g.genre_set = r.genre_set
  WHERE r.method = 'genre' AND g.rank <= r.n
  UNION ALL
  SELECT r.request_id, r.user_id, r.method, NULL::VARCHAR[], p.rank, p.movie_id, p.mean_rating
  FROM routed r JOIN pop p ON p.rank <= r.n
  WHERE r.method = 'popularity')
""")


ROUTED_ANSWERS_SQL = _routing_sql(True) + """
SELECT request_id, user_id, method, genres_used, rank::INT AS rank, movie_id, title, predicted_rating
FROM answers JOIN movies USING (movie_id)"""

TWO_WAY_ANSWERS_SQL = _routing_sql(False) + """
SELECT request_id, user_id, rank::INT AS rank, movie_id, title, predicted_rating, method
FROM answers JOIN movies USING (movie_id)"""

ROUTE_COVERAGE_SQL = _routing_sql(True) + """
SELECT method, count(*) AS n_requests FROM routed GROUP BY method"""
