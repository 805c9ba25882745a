from reelrank.operators import subset

from table_shapes import RATINGS


def _df(spark, pairs):
    return spark.createDataFrame([(u, m, 4.0, 0) for u, m in pairs], RATINGS)


def test_ordered_pass_is_not_a_fixed_point(spark):
    # Movie 1 has 3 ratings, movie 2 has 2; users: a rated both, b and c only movie 1.
    pairs = [(1, 1), (1, 2), (2, 1), (3, 1), (4, 2)]
    out = subset.active_subset(_df(spark, pairs), movie_min=2, user_min=2, max_users=10, max_movies=10)
    # Movie support keeps all; user activity keeps only user 1, leaving movie 2 at one rating.
    assert sorted((r.user_id, r.movie_id) for r in out.collect()) == [(1, 1), (1, 2)]


def test_thresholds_are_inclusive(spark):
    pairs = [(u, 1) for u in range(20)] + [(u, 2) for u in range(19)]
    out = subset.min_item_support(_df(spark, pairs), 20)
    assert {r.movie_id for r in out.collect()} == {1}


def test_caps_break_count_ties_by_smaller_id(spark):
    pairs = [(u, m) for u in (7, 3, 5) for m in (1, 2)] + [(9, 1)]
    users = {r.user_id for r in subset.cap_top_users(_df(spark, pairs), 2).collect()}
    assert users == {3, 5}
    movies = {r.movie_id for r in subset.cap_top_items(_df(spark, pairs), 1).collect()}
    assert movies == {1}
    assert subset.cap_top_users(_df(spark, pairs), 100).count() == len(pairs)


def test_sparse_users_excludes_five(spark):
    pairs = [(1, m) for m in range(4)] + [(2, m) for m in range(5)]
    got = {(r.user_id, r.n_ratings) for r in subset.sparse_users(_df(spark, pairs)).collect()}
    assert got == {(1, 4)}


def test_rating_pivot_fills_zeros_and_masks(spark):
    from reelrank.operators.pivot import rating_pivot, user_positions
    d = spark.createDataFrame([(5, 1, 3.0), (2, 1, 0.5), (9, 2, 4.0), (7, 3, 1.0)],
                              "user_id long, movie_id long, rating double")
    named = user_positions(spark.createDataFrame([(9,), (2,), (5,), (5,), (None,)], "user_id long"))
    assert sorted(map(tuple, named.collect())) == [(2, 0), (5, 1), (9, 2)]
    assert sorted(map(tuple, rating_pivot(d, named).collect())) == [
        (1, [0.5, 3.0, 0.0], [1, 1, 0]), (2, [0.0, 0.0, 4.0], [0, 0, 1])]
