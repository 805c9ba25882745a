"""Extending, testing and tuning the saved model, against plain Python over the same tables."""

import collections
import hashlib
import math
import os

import numpy as np
import pytest

from reelrank.operators import backtest, neighbours
from reelrank.plans import jobs, queries
from reelrank.sources import tables
from reelrank.sources.model_store import FactorModel

T = backtest.TRAINED_AT


def latest(rows):
    """(rating, timestamp) of every pair: the latest row, then the highest rating."""
    best = {}
    for r in rows:
        if r.user_id is not None and r.movie_id is not None and r.rating is not None and math.isfinite(r.rating):
            key = (r.user_id, r.movie_id)
            best[key] = max(best.get(key, (-math.inf, 0)), (r.timestamp, r.rating))
    return {key: (rating, at) for key, (at, rating) in best.items()}


def mean(values):
    values = list(values)
    return sum(values) / len(values) if values else None


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def world(spark, data_root, request):
    """The tables as plain Python values: root, D, H, movie means and factors, user factors, titles."""
    root = os.path.join(data_root, request.param)
    rows = tables.ratings(spark, root).collect()
    model = jobs.saved_model(spark, root)
    return (root, latest(rows), latest(r for r in rows if r.timestamp < T),
            {r.movie_id: (r.item_mean, r.factors) for r in model.movies.collect()},
            {r.user_id: r.factors for r in model.users.collect()},
            {r.movie_id: r.title for r in tables.movies(spark, root).collect()})


def by_movie(table):
    found = collections.defaultdict(list)
    for (_, movie), (rating, _) in table.items():
        found[movie].append(rating)
    return found


def test_new_ids_get_ridge_factors_and_saved_rows_stay(spark, world, scratch):
    root, d, _, movies, users, _ = world
    samples = collections.defaultdict(list)
    means = {m: mean(r) for m, r in by_movie(d).items()}
    for (u, m), (rating, _) in d.items():
        if u not in users:
            samples["user", u] += [(movies[m][1], rating - movies[m][0])] if m in movies else []
        if m not in movies:
            samples["movie", m] += [(users[u], rating - means[m])] if u in users else []
    got = {(r.side, r.id): r for r in jobs.extend_saved_model(spark, root, scratch + "/extended").collect()}
    assert got.keys() == samples.keys()
    assert {side for side, _ in got} == {"user", "movie"}
    for (side, i), pairs in samples.items():
        z, y = np.array([p[0] for p in pairs]).reshape(-1, 15), np.array([p[1] for p in pairs])
        want = np.linalg.solve(z.T @ z + 15 * np.eye(15), z.T @ y)
        assert got[side, i].factors == pytest.approx(want.tolist(), abs=1e-9)
        assert got[side, i].item_mean == (None if side == "user" else pytest.approx(means[i]))
    model = jobs.extend_saved_model(spark, root, scratch + "/extended")
    assert model.count() == len(got)
    written = {r.movie_id: (r.item_mean, r.factors) for r in
               jobs.load_model(spark, next(_attempts(scratch + "/extended/model"))).movies.collect()}
    assert len(written) == len(movies) + sum(side == "movie" for side, _ in got)
    assert all(written[m] == row for m, row in movies.items())


def _attempts(path):
    return (f"{path}/{name}" for name in os.listdir(path))


@pytest.mark.parametrize("block", [5, 4096])
def test_similar_movies_match_all_distances(spark, world, block, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_MOVIES", block)
    root, d, _, movies, _, titles = world
    if block == 5 and len(movies) > 100:
        monkeypatch.setattr(neighbours, "BLOCK_MOVIES", 60)
    counts = {m: len(r) for m, r in by_movie(d).items()}
    candidates = [m for m in movies if m in titles and counts.get(m, 0) >= 20]
    want = {}
    for m, (_, x) in movies.items():
        near = sorted((math.sqrt(sum((a - b) ** 2 for a, b in zip(x, movies[c][1]))), c) for c in candidates if c != m)
        want.update({(m, i): (c, titles[c], pytest.approx(far)) for i, (far, c) in enumerate(near[:5], 1)})
    got = {(r.movie_id, r["rank"]): (r.similar_movie_id, r.title, r.distance)
           for r in queries.similar_movies(spark, root).collect()}
    assert got == want


def test_distant_blocks_are_skipped_and_ties_rank_by_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_MOVIES", 4)
    met = []
    compared = neighbours._compared
    monkeypatch.setattr(neighbours, "_compared",
                        lambda left, right, pairs, n: met.append((len(pairs), len(left.cell) * len(right.cell)))
                        or compared(left, right, pairs, n))
    # Made-up factors: far-apart groups of movies, each with several at the same place.
    rows = [(10 * g + i, [100.0 * g, float(i // 2)]) for g in range(8) for i in range(6)]
    df = spark.createDataFrame(rows, "movie_id long, factors array<double>")
    got = {(r.movie_id, r["rank"]): (r.similar_movie_id, r.distance) for r in neighbours.nearest_movies(df, df, 2).collect()}
    for m, x in rows:
        near = sorted((math.dist(x, y), o) for o, y in rows if o != m)[:2]
        assert [got[m, i] for i in (1, 2)] == [(o, far) for far, o in near]
    assert sum(n for n, _ in met) < met[0][1]
    assert neighbours.nearest_movies(df, df.limit(0), 2).count() == 0


def test_few_pairs_of_a_block_need_their_exact_distance():
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(20, 15)), rng.normal(size=(5000, 15))
    b[10] = b[4000] = a[0]
    row, column, far = neighbours.nearest_rows(a, b, np.square(b).sum(axis=1), 6, np.empty((20, 5000)))
    assert len(row) < 20 * 60
    for i in range(20):
        exact = np.sqrt(((a[i] - b) ** 2).sum(axis=1))
        assert set(np.argsort(exact)[:6]) <= set(column[row == i])
        assert far[row == i] == pytest.approx(exact[column[row == i]])


def test_backtest_counts_every_rating_since_training(spark, world):
    root, d, h, movies, users, _ = world
    overall = mean(r for r, _ in h.values()) or 0.0
    means = {m: mean(r) for m, r in by_movie(h).items()}
    periods = collections.defaultdict(list)
    for (u, m), (rating, at) in d.items():
        if at >= T:
            model = overall if m not in movies else movies[m][0] + sum(
                a * b for a, b in zip(movies[m][1], users.get(u, [0.0] * 15)))
            periods[(at - T) // 2592000].append((m not in movies, (model - rating) ** 2, (means.get(m, overall) - rating) ** 2))
    want = {p: (len(e), sum(x[0] for x in e), pytest.approx(math.sqrt(mean(x[1] for x in e))),
                pytest.approx(math.sqrt(mean(x[2] for x in e)))) for p, e in periods.items()}
    got = {r.period: tuple(r)[1:] for r in queries.backtest_saved_model(spark, root).collect()}
    assert got == want and want


def test_top_lists_match_a_plain_count(spark, world):
    root, d, h, movies, users, _ = world
    rated, relevant = collections.defaultdict(set), collections.defaultdict(set)
    for u, m in h:
        rated[u].add(m)
    for (u, m), (rating, at) in d.items():
        if at >= T and rating >= 4 and (u, m) not in h:
            relevant[u].add(m)
    judged = [u for u in relevant if len(rated[u]) >= 5]
    means = {m: mean(r) for m, r in by_movie(h).items() if len(r) >= 20}
    zeros = [0.0] * 15

    def score(u, m):
        base, x = movies.get(m, (0.0, zeros))
        return base + sum(a * b for a, b in zip(x, users.get(u, zeros)))

    want = {}
    for method, value in (("personalized", score), ("popularity", lambda u, m: means[m])):
        hits = {u: len(relevant[u] & set(sorted((m for m in means if m not in rated[u]), key=lambda m: (-value(u, m), m))[:5]))
                for u in judged}
        want[method] = (len(judged), pytest.approx(mean(hits[u] / 5 for u in judged)),
                        pytest.approx(mean(hits[u] / len(relevant[u]) for u in judged)))
    got = {r.method: tuple(r)[1:] for r in queries.evaluate_top_lists(spark, root).collect()}
    assert got == want and judged


def test_no_ratings_give_empty_lists(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    states = backtest.states_as_of(tables.ratings(spark, root).limit(0), T)
    model = jobs.saved_model(spark, root)
    assert backtest.error_by_period(states, model).count() == 0
    assert sorted(map(tuple, backtest.top_list_quality(states, model).collect())) == [
        ("personalized", 0, None, None), ("popularity", 0, None, None)]


def start(side, i, k):
    def uniform(j, t):
        return (int(hashlib.md5(f"42:{side}:{i}:{j}:{t}".encode()).hexdigest()[:15], 16) + 1) / 2**60
    return [0.1 * math.sqrt(-2 * math.log(uniform(j, 0))) * math.cos(2 * math.pi * uniform(j, 1)) for j in range(k)]


def plain_training(train, test, lam, steps, k=15, alpha=0.0007):
    """Squared errors on ``test`` after full-batch steps over ``train``, both (user, movie, rating)."""
    means = {m: mean(r for _, o, r in train if o == m) for m in {m for _, m, _ in train}}
    us, ms = sorted({u for u, _, _ in train}), sorted(means)
    t, x = np.array([start("user", u, k) for u in us]), np.array([start("movie", m, k) for m in ms])
    ui, mi = np.array([us.index(u) for u, _, _ in train]), np.array([ms.index(m) for _, m, _ in train])
    c = np.array([r - means[m] for _, m, r in train])
    for _ in range(steps):
        e = (x[mi] * t[ui]).sum(axis=1) - c
        gx, gt = np.zeros_like(x), np.zeros_like(t)
        np.add.at(gx, mi, e[:, None] * t[ui])
        np.add.at(gt, ui, e[:, None] * x[mi])
        x, t = x - alpha * (gx + lam * x), t - alpha * (gt + lam * t)
    predict = lambda u, m: means.get(m, 0.0) + (x[ms.index(m)] @ t[us.index(u)] if u in us and m in means else 0.0)
    overall = mean(r for _, _, r in train)
    return [(predict(u, m) - r) ** 2 for u, m, r in test], [(means.get(m, overall) - r) ** 2 for _, m, r in test]


@pytest.fixture(scope="module")
def subset(spark, data_root):
    rows = [(r.user_id, r.movie_id, r.rating) for r in jobs.active_subset(spark, os.path.join(data_root, "sf0.01")).collect()]
    return sorted(rows, key=lambda r: hashlib.md5(f"42:{r[0]}:{r[1]}".encode()).hexdigest())


def test_fixed_holdout_matches_plain_training(spark, data_root, scratch, subset):
    cut = math.floor(0.8 * len(subset))
    model, base = plain_training(subset[:cut], subset[cut:], 15.0, 6)
    row = jobs.holdout_evaluate_fixed_steps(spark, os.path.join(data_root, "sf0.01"), scratch,
                                            jobs.TrainParams(steps=6)).first()
    assert (row.n_train, row.n_test) == (cut, len(subset) - cut)
    assert row.rmse_model == pytest.approx(math.sqrt(mean(model)), rel=1e-9)
    assert row.rmse_baseline == pytest.approx(math.sqrt(mean(base)), rel=1e-9)
