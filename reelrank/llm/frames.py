"""Shared steps of the corpus operators: read tables, keep intermediate tables, add columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.llm.words import text_blocks
from reelrank.session import new_work_dir
from reelrank.sources.tables import table_path


ROW_BITS = 33


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts lineage: what follows reads the same rows in the same
    partitions, also after executors are lost.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, job: str, stored: bool = False) -> DataFrame:
    """Every row of ``docs`` as one column ``document``, with a ``row`` number that all later reads agree on.

    The upper bits of the number say in which part of the table the row lies,
    the lower ``ROW_BITS`` its place there.  With ``stored``, ``docs`` is read
    from files that do not change meanwhile, and rows are known by file and
    place; else they are written with their numbers first.
    """
    document = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    if not stored:
        return keep(docs.select(document, F.monotonically_increasing_id().alias("row")), job)
    placed = docs.select(document, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"))
    # One row per file reaches the driver.
    files = sorted(row["file"] for row in placed.select("file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "part long, file string")
    return placed.join(F.broadcast(numbers), "file").select(
        "document", (F.shiftleft("part", ROW_BITS) + F.col("index")).alias("row"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added while ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_text(df: DataFrame, schema: StructType, work: Callable[[pa.RecordBatch], dict],
             column: str = "text") -> DataFrame:
    """Apply ``work`` to runs of rows whose texts have a bounded size together.

    ``work`` returns the output columns by name.
    """
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, column):
                columns = work(block)
                arrays = [_as_array(columns[field.name]).cast(field.type) for field in arrow]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(run, schema)


def _as_array(values: pa.Array | np.ndarray | list) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def utf8_size(column: str | Column) -> Column:
    """Bytes of a text in UTF-8, 0 for null."""
    return F.coalesce(F.octet_length(column), F.lit(0)).cast("long")
