"""Batch upsert of new ratings into a pair-keyed ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from reelrank.operators.cleaning import RATING_COLUMNS, interaction_table, valid_ratings


def merge_ratings(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a raw batch into a table with one row per (user_id, movie_id).

    Invalid batch rows are rejected.  For every pair the surviving row has
    the greatest timestamp, then the greatest rating, across the table and
    the batch, so merging the same batch twice changes nothing.  Only pairs
    the batch touches are regrouped: the rest of the table passes through an
    anti-join against the batch's pairs (broadcast by adaptive execution
    when the batch is small), so the table itself is not reshuffled.
    """
    fresh = valid_ratings(batch).select(*RATING_COLUMNS)
    pairs = fresh.select("user_id", "movie_id").distinct()
    untouched = existing.select(*RATING_COLUMNS).join(pairs, ["user_id", "movie_id"], "left_anti")
    touched = existing.select(*RATING_COLUMNS).join(pairs, ["user_id", "movie_id"], "left_semi")
    merged = interaction_table(touched.unionByName(fresh))
    return untouched.select(*RATING_COLUMNS).unionByName(merged.select(*RATING_COLUMNS))
