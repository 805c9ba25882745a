import os

from reelrank.operators.cleaning import interaction_table
from reelrank.operators.upsert import merge_ratings
from reelrank.plans.jobs import merge_new_ratings
from reelrank.sources.buckets import merge_batch, read_buckets

from table_shapes import RATINGS


def test_merge_keeps_latest_and_is_idempotent(spark, scratch):
    old = [(1, 10, 3.0, 100), (1, 20, 4.0, 100), (2, 10, 2.0, 50)]
    batch = [(1, 10, 5.0, 200), (1, 20, 1.0, 10), (2, 10, 2.5, 50), (3, 30, 4.0, 1),
             (None, 10, 3.0, 300), (4, 40, float("nan"), 300), (3, 30, 4.0, 1)]
    existing = interaction_table(spark.createDataFrame(old, RATINGS))
    merged = merge_ratings(existing, spark.createDataFrame(batch, RATINGS))
    expect = interaction_table(spark.createDataFrame(old + batch, RATINGS))
    assert sorted(merged.collect()) == sorted(expect.collect())
    twice = merge_ratings(merged, spark.createDataFrame(batch, RATINGS))
    assert sorted(twice.collect()) == sorted(merged.collect())
    assert merge_batch(spark, scratch + "/table", existing)
    first = merge_new_ratings(spark, scratch + "/table", spark.createDataFrame(batch, RATINGS))
    again = merge_new_ratings(spark, scratch + "/table", spark.createDataFrame(batch, RATINGS))
    assert sorted(first.collect()) == sorted(again.collect()) == sorted(expect.collect())
    assert spark.read.parquet(scratch + "/table/manifest").select("version").distinct().count() == 3


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, scratch):
    table = scratch + "/table"
    rows = [(user, movie, 3.0, 100) for user in range(200) for movie in range(5)]
    assert read_buckets(spark, table).count() == 0
    assert merge_batch(spark, table, spark.createDataFrame(rows, RATINGS), n_buckets=16) == list(range(16))
    before, reader = _files(table), read_buckets(spark, table)
    batch = [(7, 1, 5.0, 200), (7, 9, 2.0, 1), (None, 1, 5.0, 300), (8, 1, float("nan"), 300)]
    # The table keeps its buckets whatever later calls ask for.
    assert len(merge_batch(spark, table, spark.createDataFrame(batch, RATINGS), n_buckets=3)) == 1
    new = _files(table) - before
    assert before <= _files(table) and len([f for f in new if "/manifest/" not in f]) == 1
    expect = interaction_table(spark.createDataFrame(rows + batch, RATINGS))
    assert sorted(read_buckets(spark, table).collect()) == sorted(expect.collect())
    # A reader that began before the merge still sees its own rows.
    assert sorted(reader.collect()) == sorted(rows)
    # Without usable rows nothing is written, and an unfinished write is never read.
    files = _files(table + "/manifest")
    assert merge_batch(spark, table, spark.createDataFrame(batch[2:], RATINGS)) == []
    assert _files(table + "/manifest") == files
    reader.limit(3).write.parquet(table + "/write=stopped/bucket=1")
    assert read_buckets(spark, table).count() == expect.count()
