"""A ratings table in hash buckets, where a batch rewrites only the buckets it touches.

Rows are dealt to buckets by user.  A user has at most one row per movie, so
no bucket can grow hot.  Each write puts the touched buckets into a folder of
its own and then adds a manifest that names the folder of every bucket.
Files never change: readers keep the manifest they started with, and a write
that stopped before its manifest is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.operators.cleaning import valid_ratings
from reelrank.operators.upsert import merge_ratings
from reelrank.sources import versioned

BUCKETS = 64  # of a new table; pick them so that one bucket suits one task
MANIFEST = "bucket int, folder string, n_buckets int"


def _bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(n_buckets)).cast("int")


def _manifest(spark: SparkSession, table_dir: str) -> tuple[dict[int, str], int | None]:
    """Folder of each filled bucket, and how many buckets the table has (None for a new one)."""
    rows = versioned.read_latest(spark, f"{table_dir.rstrip('/')}/manifest", MANIFEST).collect()
    return {r["bucket"]: r["folder"] for r in rows}, rows[0]["n_buckets"] if rows else None


def _read(spark: SparkSession, table_dir: str, folders: dict[int, str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schemas.RATINGS)
    paths = [f"{table_dir.rstrip('/')}/{folder}/bucket={bucket}" for bucket, folder in sorted(folders.items())]
    return spark.read.schema(schemas.RATINGS).parquet(*paths)


def read_buckets(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table; empty if nothing was written yet."""
    return _read(spark, table_dir, _manifest(spark, table_dir)[0])


def merge_batch(spark: SparkSession, table_dir: str, batch: DataFrame, n_buckets: int = BUCKETS) -> list[int]:
    """Upsert a raw batch into the table and return the buckets it rewrote.

    Per (user_id, movie_id) the row with the greatest timestamp stays, then the
    greatest rating, so a repeated batch changes nothing.  Invalid rows are left
    out; a batch without valid rows writes nothing.  ``n_buckets`` counts for a
    new table only.  One writer at a time.
    """
    folders, held = _manifest(spark, table_dir)
    n_buckets = held or n_buckets
    folder = f"write={uuid.uuid4().hex[:12]}"
    touched = set()
    if folders:
        buckets = valid_ratings(batch).select(_bucket(n_buckets).alias("bucket")).distinct()
        touched = {row["bucket"] for row in buckets.collect()}
    old = _read(spark, table_dir, {b: f for b, f in folders.items() if b in touched})
    (merge_ratings(old, batch).withColumn("bucket", _bucket(n_buckets)).repartition("bucket")
     .write.partitionBy("bucket").parquet(f"{table_dir.rstrip('/')}/{folder}"))
    written = [int(f.rsplit("=", 1)[1]) for f in versioned.folders(spark, f"{table_dir.rstrip('/')}/{folder}/bucket=*")]
    if written:
        folders |= dict.fromkeys(written, folder)
        manifest = spark.createDataFrame([(b, f, n_buckets) for b, f in sorted(folders.items())], MANIFEST)
        versioned.write_next(manifest.coalesce(1), f"{table_dir.rstrip('/')}/manifest")
    return sorted(written)
