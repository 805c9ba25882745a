from reelrank.operators import recommend
from reelrank.sources.model_store import FactorModel

from table_shapes import MOVIES, RATINGS

REQUESTS = "request_id long, requested_at timestamp_ntz, user_id long, genres string, n_recs int"


def _ratings(spark, by_movie):
    rows, user = [], 1000
    for movie, (count, value) in by_movie.items():
        for _ in range(count):
            rows.append((user, movie, value, 0))
            user += 1
    return spark.createDataFrame(rows, RATINGS)


def test_popularity_threshold_and_missing_title(spark):
    d = _ratings(spark, {1: (20, 4.0), 2: (19, 5.0), 3: (25, 3.0), 4: (30, 4.5)})
    movies = spark.createDataFrame([(1, "One", "A"), (3, "Three", "B")], MOVIES)
    got = [(r.rank, r.movie_id) for r in recommend.popularity_recommend(d, movies, n=2).orderBy("rank").collect()]
    # Movie 2 has 19 ratings; movie 4 ranks first but has no catalogue row.
    assert got == [(2, 1)]


def test_genre_fallbacks(spark):
    d = _ratings(spark, {1: (50, 3.0), 2: (10, 5.0), 3: (12, 4.0), 4: (30, 4.8)})
    movies = spark.createDataFrame(
        [(1, "One", "Drama"), (2, "Two", "Drama|Comedy"), (3, "Three", "Comedy"), (4, "Four", "Horror")],
        MOVIES)
    reqs = spark.createDataFrame(
        [(1, None, None, "Drama", 5), (2, None, None, "Comedy", 5), (3, None, None, "drama", 5),
         (4, None, None, "|", 5)], REQUESTS)
    got = {}
    for r in recommend.genre_recommend(reqs, d, movies, n=5).collect():
        got.setdefault(tuple(r.genre_set), []).append((r.rank, r.movie_id))
    assert sorted(got[("Drama",)]) == [(1, 1)]            # one match reaches 50: no top-up
    assert sorted(got[("Comedy",)]) == [(1, 2), (2, 3)]  # none reaches 50: all matches rank
    assert ("drama",) not in got                          # case-sensitive, unknown matches nothing
    assert sorted(got[()]) == [(1, 4), (2, 1)]            # empty selection: popularity list


def test_routing_boundaries(spark):
    rows = [(1, m, 4.0, 0) for m in range(4)] + [(2, m, 4.0, 0) for m in range(5)]
    rows += [(100 + u, 50, 5.0, 0) for u in range(20)]
    d = spark.createDataFrame(rows, RATINGS)
    movies = spark.createDataFrame([(50, "Fifty", "Drama")] + [(m, f"M{m}", "Drama") for m in range(5)],
                                   MOVIES)
    reqs = spark.createDataFrame(
        [(1, None, 1, None, None), (2, None, 2, None, None), (3, None, 999, None, None),
         (4, None, 1, "Drama", None), (5, None, None, "Drama", 3), (6, None, None, None, None),
         (6, None, None, None, None)], REQUESTS)
    routed = {r.request_id: r.method for r in recommend.route_requests(reqs, d).collect()}
    assert routed == {1: "popularity", 2: "personalized", 3: "popularity", 4: "popularity",
                      5: "genre", 6: "popularity"}
    model = FactorModel(
        movies=spark.createDataFrame([], "movie_id long, item_mean double, factors array<double>"),
        users=spark.createDataFrame([], "user_id long, factors array<double>"))
    answers = recommend.route_recommend(reqs, d, movies, model, k=2).collect()
    assert len({(r.request_id, r.rank) for r in answers}) == len(answers)
    assert {r.request_id for r in answers} == {1, 2, 3, 4, 5, 6}
    pers = [r for r in answers if r.request_id == 2]
    assert pers and all(r.movie_id not in range(5) for r in pers)


def test_popularity_excluding_rated(spark):
    rows = [(u, m, float(m % 5) + 0.5, 0) for u in range(100, 130) for m in range(1, 9)]
    rows += [(1, 8, 3.0, 0), (1, 7, 3.0, 0)]
    d = spark.createDataFrame(rows, RATINGS)
    movies = spark.createDataFrame([(m, f"M{m}", "x") for m in range(1, 9)], MOVIES)
    got = [r.movie_id for r in recommend.popularity_excluding(d, movies, n=3).where("user_id = 1")
           .orderBy("rank").collect()]
    assert 8 not in got and 7 not in got and len(got) == 3


def test_genre_lists_match_single_genres_only(spark, monkeypatch):
    seen = []
    match = recommend.genre_match
    monkeypatch.setattr(recommend, "genre_match", lambda sets, movies: seen.extend(sets.collect()) or match(sets, movies))
    d = _ratings(spark, {1: (50, 3.0), 2: (10, 5.0), 3: (60, 4.0)})
    movies = spark.createDataFrame([(1, "One", "Drama"), (2, "Two", "Comedy"), (3, "Three", "Comedy|Drama")], MOVIES)
    sets = spark.createDataFrame([(["Comedy", "Drama"],), (["Comedy"],)], "genre_set array<string>")
    got = sorted((tuple(r.genre_set), r.rank, r.movie_id) for r in recommend.genre_lists(sets, d, movies, 2).collect())
    assert got == [(("Comedy",), 1, 3), (("Comedy", "Drama"), 1, 3), (("Comedy", "Drama"), 2, 1)]
    assert sorted(r.genre_set for r in seen) == [["Comedy"], ["Drama"]]
