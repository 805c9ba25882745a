"""Audits of recommendation lists, against plain Python over the same tables."""

import collections
import math
import os

import pyarrow as pa
import pytest

from reelrank.operators import audit
from reelrank.plans import jobs, queries
from reelrank.sources import tables


@pytest.fixture(scope="module")
def world(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    rated = collections.defaultdict(dict)
    for r in queries.interaction_table(spark, root).collect():
        rated[r.user_id][r.movie_id] = r.rating
    titles = {r.movie_id: r.title for r in tables.movies(spark, root).collect()}
    factors = {r.movie_id: r.factors for r in jobs.saved_model(spark, root).movies.collect()}
    lists = {(r.user_id, r["rank"]): r.movie_id for r in queries.recommend_all_users(spark, root).collect()}
    return root, rated, titles, factors, lists


def test_reasons_are_the_nearest_liked_movies(spark, world):
    root, rated, titles, factors, lists = world
    got = {(r.user_id, r["rank"]): r for r in queries.explain_recommendations(spark, root).collect()}
    assert got.keys() == lists.keys() and got
    for (user, rank), movie in lists.items():
        row = got[user, rank]
        liked = [m for m, rating in rated[user].items() if rating >= 4 and m in titles and m in factors]
        assert (row.movie_id, row.title) == (movie, titles[movie])
        if not liked or movie not in factors:
            assert row[4:] == (None,) * 4
            continue
        far = {m: math.dist(factors[m], factors[movie]) for m in liked}
        assert row.distance == pytest.approx(min(far.values())) == far[row.reason_movie_id]
        assert (row.reason_title, row.reason_rating) == (titles[row.reason_movie_id], rated[user][row.reason_movie_id])


def test_equally_near_movies_go_by_id_in_any_chunk(monkeypatch):
    monkeypatch.setattr(audit, "CHUNK_PAIRS", 2)
    listed = pa.table({"user_id": [2, 1, 1, 3], "rank": pa.array([1, 2, 1, 1], pa.int32()), "movie_id": [50, 51, 50, 50],
                       "factors": [[0.0, 0.0], [4.0, 0.0], [0.0, 0.0], [0.0, 0.0]]})
    liked = pa.table({"user_id": [1, 1, 1, 2], "movie_id": [9, 8, 50, 50], "rating": [4.0, 5.0, 4.5, 4.0],
                      "factors": [[3.0, 4.0], [-3.0, 4.0], [0.0, 0.0], [0.0, 0.0]]})
    got = audit._nearest_liked(listed, liked).to_pylist()
    # User 2 likes only the listed movie itself, user 3 likes none.
    assert [tuple(row.values()) for row in got] == [(1, 1, 8, 5.0, 5.0), (1, 2, 50, 4.5, 4.0)]


def test_exposure_counts_every_list_and_every_chance(spark, world):
    root, rated, titles, factors, lists = world
    shown = collections.Counter(lists.values())
    n_ratings = collections.Counter(m for movies in rated.values() for m in movies)
    active = [movies for movies in rated.values() if len(movies) >= 5]
    want = {(m, title, n_ratings[m], m in factors,
             sum(m not in movies for movies in active) if n_ratings[m] >= 20 else 0, shown[m]) for m, title in titles.items()}
    got = [tuple(r) for r in queries.recommendation_exposure(spark, root).collect()]
    assert set(got) == want and len(got) == len(titles)
    assert all(row[5] <= row[4] for row in got)


def test_short_lists_are_explained(spark, world):
    root, _, titles, _, _ = world
    listed = collections.Counter(r.request_id for r in queries.route_recommend(spark, root).collect())
    genres = {r.genre for r in queries.genre_vocabulary(spark, root).collect()}
    requests = {r.request_id: r for r in tables.rec_requests(spark, root).collect()}
    got = {r.request_id: r for r in queries.unfilled_requests(spark, root).collect()}
    asked = {i: 5 if r.n_recs is None else r.n_recs for i, r in requests.items()}
    assert got.keys() == {i for i, n in asked.items() if listed[i] < n}
    for i, row in got.items():
        assert (row.n_asked, row.n_listed) == (asked[i], listed[i]) and 0 <= row.n_untitled <= asked[i] - listed[i]
        if row.method == "genre":
            chosen = set(requests[i].genres.split("|")) - {""}
            assert row.unknown_genres == sorted(chosen - genres)
        else:
            assert row.unknown_genres is None
