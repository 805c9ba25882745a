"""Pseudonyms for users: distinct "First Last" display names.

The pool is every (first, last) pair of distinct tokens, but it is never
materialised: first and last tokens get dense positions in sorted order,
users get a seeded pseudo-random order, and a seeded affine permutation of
the pool indices maps the i-th user to pool index (a * i + b) mod |pool|,
with a coprime to |pool|.  Distinct users therefore get distinct pool
indices, spread over the whole pool, and each index splits into a first and
a last position joined back to the tokens.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.hashing import hash_order
from reelrank.operators.ranking import global_rank

SEED = 42
_DEC = "decimal(38,0)"


class NamePoolTooSmall(ValueError):
    """Raised when there are more users than distinct display names."""


def _permutation(seed: int, size: int) -> tuple[int, int]:
    """Multiplier coprime with ``size`` and an offset, both fixed by the seed."""
    if size <= 1:
        return 1, 0
    mix = (seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64)
    a = size // 3 + mix % max(1, size // 3)
    while math.gcd(a, size) != 1:
        a += 1
    b = (mix >> 17) % size
    return a, b


def pseudonymize_users(ratings: DataFrame, name_tokens: DataFrame, seed: int = SEED) -> DataFrame:
    """(user_id, display_name) for every distinct non-null user of ``ratings``.

    Raises :class:`NamePoolTooSmall` before anything is written when the
    pool of first x last names is smaller than the number of users.
    """
    users = ratings.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    firsts = name_tokens.where(F.col("kind") == "first").select("token").distinct()
    lasts = name_tokens.where(F.col("kind") == "last").select("token").distinct()
    n_users, n_first, n_last = users.count(), firsts.count(), lasts.count()
    pool = n_first * n_last
    if pool < n_users:
        raise NamePoolTooSmall(f"{n_users} users but only {pool} distinct names")
    if n_users == 0:
        return users.select("user_id", F.lit(None).cast("string").alias("display_name")).limit(0)
    a, b = _permutation(seed, pool)
    first_pos = global_rank(firsts, [F.col("token")], "fi").withColumnRenamed("token", "first")
    last_pos = global_rank(lasts, [F.col("token")], "li").withColumnRenamed("token", "last")
    order = [hash_order(F.lit(seed), F.col("user_id")), F.col("user_id")]
    ranked = global_rank(users, order, "r")
    idx = ((F.col("r").cast(_DEC) * F.lit(a).cast(_DEC) + F.lit(b).cast(_DEC))
           % F.lit(pool).cast(_DEC)).cast("bigint")
    placed = ranked.select("user_id", idx.alias("p")).select(
        "user_id", F.floor(F.col("p") / F.lit(n_last)).cast("bigint").alias("fi"),
        F.pmod(F.col("p"), F.lit(n_last)).alias("li"))
    return (placed.join(first_pos, "fi").join(last_pos, "li")
            .select("user_id", F.concat_ws(" ", "first", "last").alias("display_name")))


def resolve_display_names(requests: DataFrame, names: DataFrame) -> DataFrame:
    """Display name of each distinct requesting user and the name's 1-based
    position in the code-point-sorted list of all names (null if none)."""
    users = requests.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    ranked = global_rank(names.select("display_name").distinct(), [F.col("display_name")], "_r")
    named = names.select("user_id", "display_name").join(ranked, "display_name")
    return (users.join(named, "user_id", "left")
            .select("user_id", "display_name", (F.col("_r") + 1).alias("name_rank")))
