"""Catalogue operators: titles, genres and catalogue restriction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.genres import NO_GENRES, genre_list, genre_parts, genre_selection
from reelrank.functions.titles import CLEAN_TITLES_CTE, clean_title, title_year
from reelrank.operators.cleaning import CLEAN_RATINGS_CTE
from reelrank.operators.pairs import in_pairs
from reelrank.operators.ranking import global_rank
from reelrank.operators.subset import ACTIVE_SUBSET_CTE

# Movies and genre selections that meet in one task.
MOVIES_PER_TASK = 2048
SETS_PER_TASK = 4096


def attach_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings with catalogue titles; ratings of uncatalogued movies drop out."""
    return ratings.join(movies.select("movie_id", "title"), "movie_id", "inner")


def restrict_catalog(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue rows of movies that still have a rating in ``ratings``."""
    return movies.join(ratings.select("movie_id"), "movie_id", "left_semi")


def normalize_titles(movies: DataFrame) -> DataFrame:
    """Search title and year of every catalogue movie."""
    return movies.select("movie_id", clean_title(F.col("title")).alias("clean_title"),
                         title_year(F.col("title")).alias("year"))


def split_genres(movies: DataFrame) -> DataFrame:
    """One row per '|'-separated part of each non-null genres value."""
    return movies.where(F.col("genres").isNotNull()).select(
        "movie_id", F.posexplode(genre_parts(F.col("genres"))).alias("position", "genre")
    ).select("movie_id", F.col("position").cast("int"), "genre")


def catalog_cleanup(movies: DataFrame) -> DataFrame:
    """Stored title, search title, year and clean genre list per movie."""
    return movies.select("movie_id", "title",
                         clean_title(F.col("title")).alias("clean_title"),
                         title_year(F.col("title")).alias("year"),
                         genre_list(F.col("genres")).alias("genre_list"))


def genre_names(movies: DataFrame) -> DataFrame:
    """Distinct genre names of the catalogue, without the no-genre marker."""
    return (split_genres(movies).select("genre")
            .where((F.col("genre") != "") & (F.col("genre") != NO_GENRES)).distinct())


def genre_vocabulary(movies: DataFrame) -> DataFrame:
    """Distinct genre names (exact bytes) without the no-genre marker, with
    their 0-based position in ascending code-point order."""
    return global_rank(genre_names(movies), [F.col("genre")], "position").select(
        "genre", F.col("position").cast("int"))


def vocabulary_list(movies: DataFrame) -> list[str]:
    """The genre vocabulary in order; each name becomes a column or a literal."""
    return sorted((r["genre"] for r in genre_names(movies).collect()), key=lambda g: g.encode("utf-8"))


def genre_matrix(movies: DataFrame, vocabulary: list[str] | None = None) -> DataFrame:
    """Long multi-hot table: (movie_id, genre, has_genre) for every movie and
    vocabulary genre.  The bounded vocabulary is a literal array, so each
    movie row expands in place without a join."""
    vocab = vocabulary if vocabulary is not None else vocabulary_list(movies)
    parts = genre_parts(F.col("genres"))
    flags = F.array(*[F.struct(F.lit(g).alias("genre"),
                               F.coalesce(F.array_contains(parts, F.lit(g)), F.lit(False))
                               .cast("int").alias("has_genre"))
                      for g in vocab]) if vocab else F.array().cast(
        "array<struct<genre:string,has_genre:int>>")
    return movies.select("movie_id", F.explode(flags).alias("g")).select(
        "movie_id", "g.genre", "g.has_genre")


def genre_matrix_wide(movies: DataFrame, vocabulary: list[str] | None = None) -> DataFrame:
    """Wide multi-hot table: movie_id, then one 0/1 column per genre in
    vocabulary order."""
    vocab = vocabulary if vocabulary is not None else vocabulary_list(movies)
    parts = genre_parts(F.col("genres"))
    return movies.select("movie_id", *[
        F.coalesce(F.array_contains(parts, F.lit(g)), F.lit(False)).cast("int").alias(g)
        for g in vocab])


def request_genre_sets(requests: DataFrame) -> DataFrame:
    """Distinct genre selections of anonymous requests that name genres."""
    return (requests.where(F.col("user_id").isNull() & F.col("genres").isNotNull())
            .select(genre_selection(F.col("genres")).alias("genre_set"))
            .distinct())


def genre_match(genre_sets: DataFrame, movies: DataFrame) -> DataFrame:
    """(genre_set, movie_id) for catalogue movies with any selected genre, exact and case-sensitive.

    The matches far outnumber both tables.  Every selection meets every movie
    in one task, which keeps the matches, so they are never exchanged.
    """
    sets = genre_sets.select("genre_set").distinct()
    with_genres = (movies.where(F.col("genres").isNotNull())
                   .select("movie_id", F.explode(genre_list(F.col("genres"))).alias("genre"))
                   .groupBy("movie_id").agg(F.collect_set("genre").alias("own")))
    return (in_pairs(with_genres, ["movie_id"], MOVIES_PER_TASK, sets, ["genre_set"], SETS_PER_TASK)
            .where(F.arrays_overlap("genre_set", "own")).select("genre_set", "movie_id"))


# Equivalent SQL (DuckDB).
ATTACHED_TITLES_SQL = "WITH " + CLEAN_RATINGS_CTE + """
SELECT d.user_id, d.movie_id, d.rating, m.title FROM d JOIN movies m USING (movie_id)"""

RESTRICTED_CATALOG_SQL = "WITH " + ACTIVE_SUBSET_CTE + """
SELECT movie_id, title, genres FROM movies WHERE movie_id IN (SELECT movie_id FROM s)"""

CATALOGUE_SQL = "SELECT movie_id, title, genres FROM movies"

CATALOGUE_ID_TITLE_SQL = "SELECT movie_id, title FROM movies"

GENRE_PARTS_SQL = """
SELECT m.movie_id, (i - 1)::INT AS position, string_split(m.genres, '|')[i] AS genre
FROM movies m, range(1, len(string_split(m.genres, '|')) + 1) AS r(i)
WHERE m.genres IS NOT NULL"""

# Vocabulary genres as a common table expression named voc.
VOCABULARY_CTE = """parts AS (SELECT unnest(string_split(genres, '|')) AS genre
                              FROM movies WHERE genres IS NOT NULL),
voc AS (SELECT genre, (row_number() OVER (ORDER BY genre) - 1)::INT AS position
        FROM (SELECT DISTINCT genre FROM parts
              WHERE genre <> '' AND genre <> '(no genres listed)') AS g)"""

GENRE_VOCABULARY_SQL = "WITH " + VOCABULARY_CTE + " SELECT genre, position FROM voc"

GENRE_MATRIX_SQL = "WITH " + VOCABULARY_CTE + """
SELECT m.movie_id, v.genre,
       (CASE WHEN list_contains(string_split(m.genres, '|'), v.genre) THEN 1 ELSE 0 END)::INT
         AS has_genre
FROM movies m CROSS JOIN voc v"""

CLEANED_CATALOGUE_SQL = "WITH " + CLEAN_TITLES_CTE + """
SELECT movie_id, title, clean_title, year,
       coalesce(list_filter(string_split(genres, '|'),
                            lambda x: x <> '' AND x <> '(no genres listed)'), []) AS genre_list
FROM titles"""

# Genre selections of anonymous requests (sets) and catalogue genres (mg).
GENRE_SETS_CTE = """sets AS (
  SELECT DISTINCT list_sort(list_distinct(list_filter(string_split(genres, '|'), lambda x: x <> '')))
         AS genre_set
  FROM rec_requests WHERE user_id IS NULL AND genres IS NOT NULL),
mg AS (SELECT movie_id, genre FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre
                                    FROM movies WHERE genres IS NOT NULL) AS p
       WHERE genre <> '' AND genre <> '(no genres listed)'),
matches AS (SELECT DISTINCT s.genre_set, mg.movie_id
            FROM sets s JOIN mg ON list_contains(s.genre_set, mg.genre))"""

GENRE_MATCHES_SQL = "WITH " + GENRE_SETS_CTE + " SELECT genre_set, movie_id FROM matches"
