"""Exact nearest movies by their factors, without comparing all movies with each other.

Movies near one of a few centres form a block.  Each movie is first compared
with the candidates of its own block, which bounds how far away its nearest
ones can be.  By the triangle inequality, most other blocks then cannot hold
a nearer movie and are never met.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.hashing import hash_order
from reelrank.session import checkpoint_root

# Movies of a block; the larger the blocks, the fewer copies of each movie are exchanged.
BLOCK_MOVIES = 1 << 15
# Movies whose distances to the centres are held at once.
CHUNK_MOVIES = 256
# Movies whose distances to a block are held at once, few enough for a core's cache.
COMPARED_MOVIES = 32
NEAREST_SCHEMA = "movie_id long, similar_movie_id long, distance double"
# Room for rounding in the bounds.
SLACK = 1e-9


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = np.zeros((len(a), len(b)))
    for j in range(a.shape[1]):
        total += (a[:, j, None] - b[None, :, j]) ** 2
    return np.sqrt(total)


def _written(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _placed(movies: DataFrame, centres: np.ndarray) -> DataFrame:
    """Movies with the number of their nearest centre and the distance to it."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            factors = batch.column(1).flatten().to_numpy().reshape(-1, centres.shape[1])
            for at in range(0, len(factors), CHUNK_MOVIES):
                far = _distances(factors[at:at + CHUNK_MOVIES], centres)
                part = batch.slice(at, len(far))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(far.argmin(axis=1)), pa.array(far.min(axis=1))],
                    ["movie_id", "factors", "cell", "far"])

    return movies.mapInArrow(place, "movie_id long, factors array<double>, cell long, far double")


class _Blocks:
    """Blocks of bounded size: the movies of a cell, dealt over as many parts as it needs."""

    def __init__(self, placed: DataFrame):
        cells = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("radius")).collect()
        parts, first = [], 0
        self.cell, self.radius = [], []
        for row in cells:
            n = math.ceil(row["n"] / BLOCK_MOVIES)
            parts.append((row["cell"], first, n))
            self.cell += [row["cell"]] * n
            self.radius += [row["radius"]] * n
            first += n
        self.cell, self.radius = np.array(self.cell, dtype=np.int64), np.array(self.radius)
        sizes = placed.sparkSession.createDataFrame(parts, "cell long, first long, parts long")
        self.rows = placed.join(sizes, "cell").select(
            (F.col("first") + F.pmod(hash_order(F.col("movie_id")), "parts")).alias("block"), "movie_id", "factors")


def nearest_rows(a: np.ndarray, b: np.ndarray, squares: np.ndarray, n: int,
                 room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``a``, rows of ``b`` and distances of pairs that include the ``n`` nearest of ``b`` for each of ``a``.

    ``squares`` holds the squared lengths of ``b``, and ``room``, a matrix with a
    row for each of ``a`` and a column for each of ``b``, is written over.  A matrix product
    orders the distances up to rounding.  Of some groups of
    ``b``, the ``n``-th least of their least ones bounds the ``n``-th least of
    all, and only pairs within that bound get their exact distance.
    """
    near = np.matmul(-2.0 * a, b.T, out=room[:len(a)])
    near += squares
    size = max(1, math.isqrt(len(b) // n))
    groups = len(b) // size
    if groups > n:
        least = near[:, :groups * size].reshape(len(a), groups, size).min(axis=2)
        limit = np.partition(least, n - 1, axis=1)[:, n - 1] + SLACK * (np.square(a).sum(axis=1) + squares.max())
        row, column = np.nonzero(near <= limit[:, None])
    else:
        row, column = np.indices(near.shape).reshape(2, -1)
    total = np.zeros(len(row))
    for j in range(a.shape[1]):
        total += (a[row, j] - b[column, j]) ** 2
    return row, column, np.sqrt(total)


def _nearest_in_block(n: int):
    def compare(movies: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"movie_id": [], "similar_movie_id": [], "distance": []})]
        if len(movies) and len(others):
            others = others.sort_values("movie_id")
            ids, factors = others["movie_id"].to_numpy(), np.stack(others["factors"])
            finite = np.isfinite(factors).all(axis=1)
            ids, factors = ids[finite], factors[finite]
            squares, room = np.square(factors).sum(axis=1), np.empty((COMPARED_MOVIES, len(ids)))
            for at in range(0, len(movies) if len(ids) else 0, COMPARED_MOVIES):
                part = movies.iloc[at:at + COMPARED_MOVIES]
                own = part["movie_id"].to_numpy()
                # One more than asked for, as a movie may find itself.
                row, column, far = nearest_rows(np.stack(part["factors"]), factors, squares, n + 1, room)
                other = (own[row] != ids[column]) & np.isfinite(far)
                row, column, far = row[other], column[other], far[other]
                order = np.lexsort((column, far, row))
                order = order[np.arange(len(row)) - np.searchsorted(row[order], row[order]) < n]
                found.append(pd.DataFrame({"movie_id": own[row[order]], "similar_movie_id": ids[column[order]],
                                           "distance": far[order]}))
        return pd.concat(found)

    return compare


def _compared(movies: _Blocks, others: _Blocks, pairs: np.ndarray, n: int) -> DataFrame:
    """The ``n`` nearest candidates of each movie in each of the given pairs of blocks."""
    spark = movies.rows.sparkSession
    meet = spark.createDataFrame(pd.DataFrame(pairs, columns=["left", "right"]), "left long, right long")
    left = movies.rows.withColumnRenamed("block", "left").join(meet, "left")
    # New column names keep the two sides apart, as both come from the list of pairs.
    meet = meet.select(F.col("left").alias("l"), F.col("right").alias("r"))
    right = others.rows.withColumnRenamed("block", "r").join(meet, "r")
    return (left.groupBy("left", "right").cogroup(right.groupBy("l", "r"))
            .applyInPandas(_nearest_in_block(n), NEAREST_SCHEMA))


def _first(found: DataFrame, n: int) -> DataFrame:
    nearest_first = Window.partitionBy("movie_id").orderBy("distance", "similar_movie_id")
    return found.withColumn("rank", F.row_number().over(nearest_first).cast("int")).where(F.col("rank") <= n)


def nearest_movies(movies: DataFrame, candidates: DataFrame, n: int) -> DataFrame:
    """(movie_id, similar_movie_id, distance, rank): the ``n`` nearest candidates of each movie, itself left out.

    Both tables hold (movie_id, factors) with unique ids.  Distances are
    Euclidean; equally near candidates rank by id.  Only one row per block,
    and the pairs of blocks that have to meet, reach the driver.
    """
    candidates = _written(candidates.select("movie_id", "factors"))
    size = candidates.count()
    if size == 0:
        return movies.sparkSession.createDataFrame([], f"{NEAREST_SCHEMA}, rank int")
    chosen = (candidates.orderBy(hash_order(F.col("movie_id")), "movie_id").limit(math.ceil(size / BLOCK_MOVIES))
              .select("factors").collect())
    centres = np.array([row["factors"] for row in chosen])
    left_rows = _written(_placed(movies.select("movie_id", "factors"), centres))
    left, right = _Blocks(left_rows), _Blocks(_written(_placed(candidates, centres)))
    home = left.cell[:, None] == right.cell[None, :]
    found = _written(_first(_compared(left, right, np.argwhere(home), n), n))
    if home.all():
        return found
    # A movie with fewer than n neighbours so far may find them anywhere.
    last = found.where(F.col("rank") == n).select("movie_id", "distance")
    limits = (left.rows.join(last, "movie_id", "left").groupBy("block")
              .agg(F.max(F.coalesce("distance", F.lit(math.inf))).alias("reach")).collect())
    reach = np.full(len(left.cell), -math.inf)
    reach[[row["block"] for row in limits]] = [row["reach"] for row in limits]
    apart = _distances(centres, centres)[left.cell[:, None], right.cell[None, :]]
    gap = apart - left.radius[:, None] - right.radius[None, :]
    further = np.argwhere(~home & (gap <= reach[:, None] + SLACK * (1 + apart)))
    return _first(found.drop("rank").union(_compared(left, right, further, n)), n)
