"""Match catalogue movies to a poster-metadata search index.

Three equi-join tiers replace the remote title search: clean title and year,
clean title alone, raw title; titles compare after Unicode lower-casing.
The first tier with any hit wins and, within it, the best search rank, then
the smallest catalog id.  A winning hit without a poster gives a null URL;
later tiers are not consulted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.titles import CLEAN_TITLES_CTE, clean_title, title_year

# Base URL of the 200-pixel poster images of the search service.
POSTER_BASE_URL = "https://image.tmdb.org/t/p/w200"


def poster_match(movies: DataFrame, hits: DataFrame, base_url: str = POSTER_BASE_URL) -> DataFrame:
    """(movie_id, tier, catalog_id, poster_url) for every catalogue movie."""
    cat = movies.select("movie_id",
                        F.lower(clean_title(F.col("title"))).alias("_clean"),
                        title_year(F.col("title")).alias("_year"),
                        F.lower(F.col("title")).alias("_raw"))
    h = hits.select(F.lower("title").alias("_key"), F.col("year").alias("_hyear"),
                    "search_rank", "catalog_id", "poster_path")

    def tier(n: int, left_key: str, with_year: bool) -> DataFrame:
        cond = [cat[left_key] == h["_key"]]
        if with_year:
            cond.append(cat["_year"] == h["_hyear"])
        base = cat.where(F.col("_year").isNotNull()) if with_year else cat
        return base.join(h, cond).select(
            "movie_id", F.struct(F.lit(n).alias("tier"), "search_rank", "catalog_id",
                                 "poster_path").alias("hit"))

    candidates = tier(1, "_clean", True).unionByName(tier(2, "_clean", False)).unionByName(
        tier(3, "_raw", False))
    best = candidates.groupBy("movie_id").agg(F.min("hit").alias("hit"))
    return (movies.select("movie_id").join(best, "movie_id", "left")
            .select("movie_id", F.col("hit.tier").cast("int").alias("tier"),
                    F.col("hit.catalog_id").alias("catalog_id"),
                    F.when(F.col("hit.poster_path").isNotNull(),
                           F.concat(F.lit(base_url), F.col("hit.poster_path"))).alias("poster_url")))


# Equivalent SQL (DuckDB) of the three-tier match.
POSTER_MATCH_CTE = CLEAN_TITLES_CTE + """,
cm AS (SELECT movie_id, lower(clean_title) AS lc, year, lower(title) AS lr FROM titles),
h AS (SELECT lower(title) AS k, year AS hy, search_rank, catalog_id, poster_path FROM poster_hits),
cands AS (
  SELECT cm.movie_id, 1 AS tier, h.search_rank, h.catalog_id, h.poster_path
  FROM cm JOIN h ON cm.lc = h.k AND cm.year = h.hy WHERE cm.year IS NOT NULL
  UNION ALL
  SELECT cm.movie_id, 2, h.search_rank, h.catalog_id, h.poster_path FROM cm JOIN h ON cm.lc = h.k
  UNION ALL
  SELECT cm.movie_id, 3, h.search_rank, h.catalog_id, h.poster_path FROM cm JOIN h ON cm.lr = h.k),
best AS (SELECT movie_id, tier, catalog_id, poster_path,
                row_number() OVER (PARTITION BY movie_id ORDER BY tier, search_rank, catalog_id) AS o
         FROM cands QUALIFY o = 1),
posters AS (SELECT m.movie_id, b.tier::INT AS tier, b.catalog_id,
                   CASE WHEN b.poster_path IS NOT NULL
                        THEN 'https://image.tmdb.org/t/p/w200' || b.poster_path END AS poster_url
            FROM movies m LEFT JOIN best b USING (movie_id))"""

POSTER_MATCH_SQL = "WITH " + POSTER_MATCH_CTE + " SELECT movie_id, tier, catalog_id, poster_url FROM posters"
