import math

from reelrank.sources import files
from reelrank.sources.model_store import FactorModel, load_model, model_rows, save_model

from table_shapes import MOVIES, RATINGS

# Awkward catalogue rows, made up for the test.
TITLES = [
    (1, 'Matrix, The (1999)', "Action|Sci-Fi"),
    (2, '  Padded "Quoted", Title\t', None),
    (3, 'Café, A (2001)', "(no genres listed)"),
    (4, 'Line\nBreak (1990)', "Drama"),
    (5, '', "Comedy"),
]


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(TITLES, MOVIES)
    files.write_csv(df, scratch + "/movies.csv")
    back = files.read_csv_header(spark, scratch + "/movies.csv")
    assert sorted(back.collect()) == sorted(df.collect())


def test_tsv_keeps_nulls_nan_and_repeats(spark, scratch):
    rows = [(1, 2, 3.5, 10), (1, 2, 3.5, 10), (None, 2, float("nan"), 11), (4, None, None, 12)]
    files.write_ratings_tsv(spark.createDataFrame(rows, RATINGS), scratch + "/r.tsv")
    back = files.read_ratings_tsv(spark, scratch + "/r.tsv").collect()
    assert len(back) == 4
    nan_rows = [r for r in back if r.rating is not None and math.isnan(r.rating)]
    assert len(nan_rows) == 1 and nan_rows[0].user_id is None
    assert sum(1 for r in back if r.movie_id is None and r.rating is None) == 1


def test_latin1_catalogue_keeps_title_bytes(spark, scratch):
    lines = ['7|Amélie, "Le" Film (2001)|Comedy|Romance', '8|  Spaced  |Drama', '9|Plain']
    path = scratch + "/items.txt"
    with open(path, "w", encoding="iso-8859-1") as fh:
        fh.write("\n".join(lines) + "\n")
    got = {r.movie_id: r.title for r in files.read_items_latin1(spark, path).collect()}
    assert got == {7: 'Amélie, "Le" Film (2001)', 8: "  Spaced  ", 9: "Plain"}


def test_csv_to_parquet(spark, scratch):
    rows = [(1, 2, 3.5, 10), (1, 2, 3.5, 10), (None, 3, float("nan"), 11)]
    df = spark.createDataFrame(rows, RATINGS)
    df.write.option("header", "true").csv(scratch + "/in.csv")
    out = files.csv_to_parquet(spark, scratch + "/in.csv", scratch + "/out.parquet")
    assert out.count() == 3 and out.schema.simpleString() == df.schema.simpleString()


def test_model_round_trip_is_bit_exact(spark, scratch):
    movies = spark.createDataFrame([(1, 3.25, [0.1, -0.2, 1e-300]), (2, 4.0, [1 / 3, 2 / 3, 0.0])],
                                   "movie_id long, item_mean double, factors array<double>")
    users = spark.createDataFrame([(9, [5e-324, -0.0, 7.0])], "user_id long, factors array<double>")
    save_model(FactorModel(movies, users), scratch + "/model")
    back = model_rows(load_model(spark, scratch + "/model")).collect()
    orig = model_rows(FactorModel(movies, users)).collect()
    assert sorted(back) == sorted(orig)
