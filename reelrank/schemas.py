"""Explicit schemas of the tables the jobs read and write."""

from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

RATINGS = StructType([
    StructField("user_id", LongType()),
    StructField("movie_id", LongType()),
    StructField("rating", DoubleType()),
    StructField("timestamp", LongType()),
])

MOVIES = StructType([
    StructField("movie_id", LongType()),
    StructField("title", StringType()),
    StructField("genres", StringType()),
])

ITEMS_TWO_FIELDS = StructType([
    StructField("movie_id", LongType()),
    StructField("title", StringType()),
])

MOVIE_FACTORS = StructType([
    StructField("movie_id", LongType()),
    StructField("item_mean", DoubleType()),
    StructField("factors", ArrayType(DoubleType())),
])

USER_FACTORS = StructType([
    StructField("user_id", LongType()),
    StructField("factors", ArrayType(DoubleType())),
])

POSTER_HITS = StructType([
    StructField("catalog_id", LongType()),
    StructField("title", StringType()),
    StructField("year", StringType()),
    StructField("search_rank", IntegerType()),
    StructField("poster_path", StringType()),
])

REC_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("requested_at", TimestampNTZType()),
    StructField("user_id", LongType()),
    StructField("genres", StringType()),
    StructField("n_recs", IntegerType()),
])

NAME_TOKENS = StructType([
    StructField("kind", StringType()),
    StructField("token", StringType()),
])

TABLES = {
    "movie_ratings": RATINGS,
    "movies": MOVIES,
    "movie_factors": MOVIE_FACTORS,
    "user_factors": USER_FACTORS,
    "poster_hits": POSTER_HITS,
    "rec_requests": REC_REQUESTS,
    "name_tokens": NAME_TOKENS,
}
