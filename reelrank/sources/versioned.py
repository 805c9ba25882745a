"""A table kept as numbered versions under one folder.

Each write adds ``version=N`` (N one higher than the newest) and readers
take the newest version, so replacing a table never deletes or overwrites
files and a reader never sees a half-written version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders matching ``pattern``, in any file system that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def write_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small new file in any file system that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    try:
        out.write(data)
    finally:
        out.close()


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write has finished.

    Spark marks a finished write with a ``_SUCCESS`` file; a save that was
    interrupted has none and is never read.
    """
    return [f.rsplit("/", 1)[0] for f in folders(spark, f"{pattern.rstrip('/')}/_SUCCESS")]


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` under ``path`` unless an earlier run has finished doing so; read it back.

    Each try has a folder of its own, so a job that stopped can start again in
    its folder and goes on from the same rows.
    """
    spark, attempts = df.sparkSession, f"{path.rstrip('/')}/attempt=*"
    if not complete_folders(spark, attempts):
        df.write.parquet(f"{path.rstrip('/')}/attempt={uuid.uuid4().hex[:12]}")
    return spark.read.schema(df.schema).parquet(complete_folders(spark, attempts)[0])


def _numbers(folders: list[str]) -> list[int]:
    return [int(f.rsplit("version=", 1)[1]) for f in folders]


def read_latest(spark: SparkSession, table_dir: str, schema: str | StructType) -> DataFrame:
    """The newest finished version, or an empty table if there is none."""
    versions = _numbers(complete_folders(spark, f"{table_dir.rstrip('/')}/version=*"))
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir.rstrip('/')}/version={max(versions)}")


def write_next(df: DataFrame, table_dir: str) -> int:
    """Write ``df`` as the next version, past any that was interrupted; returns its number."""
    table = table_dir.rstrip("/")
    version = 1 + max(_numbers(folders(df.sparkSession, f"{table}/version=*")), default=-1)
    df.write.parquet(f"{table}/version={version}")
    return version
