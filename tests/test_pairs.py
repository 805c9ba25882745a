"""Pairs of two tables are made in place: neither they nor copies of the tables are exchanged."""

from reelrank.operators import catalog

from table_shapes import MOVIES


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_genre_matches_are_not_exchanged(spark, capsys):
    movies = spark.createDataFrame([(1, "One", "Drama|Comedy"), (2, "Two", "Comedy"), (3, "Three", None),
                                    (4, "Four", "(no genres listed)"), (5, "Five", "drama")], MOVIES)
    sets = spark.createDataFrame([(["Comedy", "Drama"],), (["Drama"],), (["Drama"],), ([],)], "genre_set array<string>")
    got = catalog.genre_match(sets, movies)
    assert sorted((tuple(r.genre_set), r.movie_id) for r in got.collect()) == [
        (("Comedy", "Drama"), 1), (("Comedy", "Drama"), 2), (("Drama",), 1)]
    assert "Exchange" not in _plan(got, capsys)
