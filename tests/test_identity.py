import pytest

from reelrank.operators.identity import NamePoolTooSmall, pseudonymize_users, resolve_display_names

from table_shapes import RATINGS


def _tokens(spark, firsts, lasts):
    # Invented name parts, made up for the test.
    rows = [("first", f) for f in firsts] + [("last", s) for s in lasts]
    return spark.createDataFrame(rows, "kind string, token string")


def test_names_are_unique_and_stable(spark):
    ratings = spark.createDataFrame([(u, 1, 4.0, 0) for u in range(40)] + [(None, 1, 4.0, 0)], RATINGS)
    tokens = _tokens(spark, ["Ana", "Bo", "Cy", "Dé", "Eli", "Ana"], ["Xu", "Yé", "Zo-Ri", "Wu", "Vi", "Ur", "Ti", "Sa"])
    a = {r.user_id: r.display_name for r in pseudonymize_users(ratings, tokens).collect()}
    b = {r.user_id: r.display_name for r in pseudonymize_users(ratings.repartition(3), tokens).collect()}
    assert a == b and len(a) == 40 and len(set(a.values())) == 40
    assert all(len(n.split(" ")) == 2 for n in a.values())
    c = {r.user_id: r.display_name for r in pseudonymize_users(ratings, tokens, seed=7).collect()}
    assert c != a


def test_pool_too_small_fails(spark):
    ratings = spark.createDataFrame([(u, 1, 4.0, 0) for u in range(7)], RATINGS)
    with pytest.raises(NamePoolTooSmall):
        pseudonymize_users(ratings, _tokens(spark, ["A", "B"], ["C", "D", "D"]))


def test_resolve_display_names_ranks(spark):
    names = spark.createDataFrame([(1, "Bo Xu"), (2, "Ana Yé"), (3, "Cy Wu")],
                                  "user_id long, display_name string")
    reqs = spark.createDataFrame([(1, None, 2, None, None), (2, None, 9, None, None)],
                                 "request_id long, requested_at timestamp_ntz, user_id long, genres string, n_recs int")
    got = {r.user_id: (r.display_name, r.name_rank) for r in resolve_display_names(reqs, names).collect()}
    assert got == {2: ("Ana Yé", 1), 9: (None, None)}
