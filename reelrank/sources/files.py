"""Delimited-text and Parquet readers and writers with explicit schemas.

Text formats are always read with a declared schema (never inferred), in
PERMISSIVE mode, so a malformed field becomes null instead of dropping or
shifting the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import schemas


def read_ratings_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless tab-separated ratings: user_id, movie_id, rating, timestamp.

    Empty fields read as null and the text ``NaN`` as a NaN rating.
    """
    return (spark.read
            .option("sep", "\t")
            .option("header", "false")
            .option("mode", "PERMISSIVE")
            .option("nanValue", "NaN")
            .option("nullValue", "")
            .schema(schemas.RATINGS)
            .csv(path))


def read_items_latin1(spark: SparkSession, path: str) -> DataFrame:
    """Headerless pipe-separated ISO-8859-1 catalogue; keeps the id and title.

    Lines carry any number of trailing genre fields; the two-field schema
    drops them.  Quoting is switched off so quote characters are ordinary
    text, and padding inside the title is kept.
    """
    return (spark.read
            .option("sep", "|")
            .option("header", "false")
            .option("encoding", "ISO-8859-1")
            .option("quote", "\u0000")
            .option("escape", "\u0000")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "PERMISSIVE")
            .schema(schemas.ITEMS_TWO_FIELDS)
            .csv(path))


def _csv_reader(spark: SparkSession):
    return (spark.read
            .option("header", "true")
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "PERMISSIVE"))


# Stands for a quoted empty field while parsing, so that it reads back as an
# empty string and only an unquoted empty field reads as null.
_QUOTED_EMPTY = "\u0001\u0002"


def read_csv_header(spark: SparkSession, path: str, schema=schemas.MOVIES) -> DataFrame:
    """Header CSV with RFC-4180 quoting (doubled inner quotes, quoted commas
    and line breaks); padding inside values is kept, an unquoted empty field
    is null and a quoted empty field ``""`` is the empty string."""
    df = _csv_reader(spark).option("emptyValue", _QUOTED_EMPTY).schema(schema).csv(path)
    return df.select([
        (F.when(F.col(f.name) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name))
         if f.dataType.simpleString() == "string" else F.col(f.name)).alias(f.name)
        for f in df.schema.fields])


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV ratings export with the canonical four columns.

    Numbers hold no line breaks, so a large file is split over many tasks.
    """
    return (_csv_reader(spark).option("multiLine", "false").option("nanValue", "NaN")
            .schema(schemas.RATINGS).csv(path))


def read_ratings_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Ratings from Parquet, cast to the declared schema; nothing is filtered."""
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                      for f in schemas.RATINGS.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV that reads back identically with :func:`read_csv_header`.

    Values with commas, quotes or line breaks are quoted with doubled inner
    quotes; white space is never trimmed; null is an empty unquoted field and
    an empty string is written quoted so the two stay apart.
    """
    (df.write.mode("errorifexists")
     .option("header", "true")
     .option("quote", '"')
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "")
     .option("emptyValue", '""')
     .csv(path))


def write_ratings_tsv(df: DataFrame, path: str) -> None:
    """Headerless tab-separated ratings, nulls empty and NaN as ``NaN``."""
    (df.select("user_id", "movie_id", "rating", "timestamp").write
     .mode("errorifexists").option("sep", "\t").option("header", "false")
     .option("nullValue", "").csv(path))


def write_parquet(df: DataFrame, path: str, compression: str = "zstd") -> None:
    """Compressed columnar copy of ``df``."""
    df.write.mode("errorifexists").option("compression", compression).parquet(path)


def csv_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str) -> DataFrame:
    """Convert a header CSV ratings export to Parquet; returns the written table."""
    write_parquet(read_ratings_csv(spark, csv_path), parquet_path)
    return read_ratings_parquet(spark, parquet_path)
