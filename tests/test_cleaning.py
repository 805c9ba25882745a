from reelrank.operators import cleaning

from table_shapes import MOVIES, RATINGS

NAN, INF = float("nan"), float("inf")

# Rows with every kind of defect next to clean ones.
ROWS = [
    (1, 10, 4.0, 100), (1, 10, 4.0, 100),          # exact repeat
    (1, 20, 3.0, 100), (1, 20, 5.0, 200),          # re-rated later
    (1, 30, 2.0, 300), (1, 30, 4.5, 300),          # same time: greater rating wins
    (2, 10, 1.0, 50), (2, 10, 2.0, 10),            # late row with an older stamp
    (None, 10, 3.0, 1), (3, None, 3.0, 1),         # null keys
    (3, 10, None, 1), (3, 20, NAN, 1), (3, 30, INF, 1),
    (4, 99, 3.5, 7), (5, 10, 7.0, 8), (5, 20, 3.3, 9),  # orphan, off scale
]


def test_interaction_table_keeps_latest_valid_row(spark):
    df = spark.createDataFrame(ROWS, RATINGS)
    got = {(r.user_id, r.movie_id): (r.rating, r.timestamp)
           for r in cleaning.interaction_table(df).collect()}
    assert got == {(1, 10): (4.0, 100), (1, 20): (5.0, 200), (1, 30): (4.5, 300),
                   (2, 10): (1.0, 50), (4, 99): (3.5, 7), (5, 10): (7.0, 8), (5, 20): (3.3, 9)}


def test_quarantine_reasons(spark):
    df = spark.createDataFrame(ROWS, RATINGS)
    got = sorted((r.user_id or 0, r.movie_id or 0, r.reason)
                 for r in cleaning.quarantine_invalid_ratings(df).collect())
    assert got == [(0, 10, "null_key"), (3, 0, "null_key"), (3, 10, "null_rating"),
                   (3, 20, "nonfinite_rating"), (3, 30, "nonfinite_rating")]
    valid = cleaning.valid_ratings(df).count()
    assert valid + len(got) == len(ROWS)


def test_validate_ratings_report(spark):
    df = spark.createDataFrame(ROWS, RATINGS)
    movies = spark.createDataFrame([(10, "A", None), (20, "B", None), (30, "C", None)], MOVIES)
    r = cleaning.validate_ratings(df, movies).collect()[0].asDict()
    assert r == {"n_rows": 16, "n_null_key": 2, "n_null_rating": 1, "n_nonfinite_rating": 2,
                 "n_repeat_rows": 1, "n_rerated_pairs": 3, "n_orphan_rows": 1, "n_off_scale": 2}


def test_canonical_columns_reads_epoch_as_utc(spark):
    df = spark.createDataFrame([(1, 2, 3.0, 0), (1, 2, NAN, 1700000000)], RATINGS)
    out = cleaning.canonical_columns(df)
    assert out.columns == ["user_id", "item_id", "rating", "ts"]
    assert [str(r.ts) for r in out.collect()] == ["1970-01-01 00:00:00", "2023-11-14 22:13:20"]


def test_tasks_of_the_interaction_table_follow_its_rows(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 10)
    rows = spark.range(200).selectExpr("id AS user_id", "id AS movie_id", "1.0D AS rating", "id AS timestamp")
    assert cleaning.interaction_table(rows).rdd.getNumPartitions() == 20
