"""The model with genre factors: its cost against a proven lower bound, and the grid behind its sums."""

import collections
import glob
import os

import numpy as np
from reelrank.plans import jobs
from reelrank.sources import tables
from reelrank.sources.model_store import load_model

LAMBDA = 15.0


def cost(ratings, genres_of, rows):
    """J of the model in ``rows``, and the ratings less their movie's mean."""
    movies = {int(r.id): np.array(r.factors) for r in rows if r.side == "movie"}
    means = {int(r.id): r.item_mean for r in rows if r.side == "movie"}
    users = {int(r.id): np.array(r.factors) for r in rows if r.side == "user"}
    genres = {r.id: np.array(r.factors) for r in rows if r.side == "genre"}
    own = {m: v - (np.mean([genres[g] for g in genres_of[m]], axis=0) if genres_of[m] else 0) for m, v in movies.items()}
    y = np.array([r.rating - means[r.movie_id] for r in ratings])
    errors = y - np.array([movies[r.movie_id] @ users[r.user_id] for r in ratings])
    norms = sum(v @ v for side in (own, users, genres) for v in side.values())
    return 0.5 * errors @ errors + 0.5 * LAMBDA * norms, y


def lowest_cost(movie, user, y, shares, passes=110):
    """A value that no model's cost can be below, however many factors it has.

    ``shares`` holds the weights of a movie's own factors and its genres'.
    Over all products of factors the problem is convex (the penalty becomes
    lambda times the sum of singular values), and any errors e bound it by
    sum(y e) - sum(e e) / 2, if no singular value of their matrix is above lambda.
    """
    step = 1.0 / np.linalg.norm(shares, 2) ** 2
    matrix = np.zeros((len(shares), user.max() + 1))

    def errors(z):
        e = y - (shares @ z)[movie, user]
        matrix[movie, user] = e
        return e, shares.T @ matrix

    z = ahead = np.zeros((shares.shape[1], matrix.shape[1]))
    for i in range(passes):
        moved = ahead + step * errors(ahead)[1]
        squares, left = np.linalg.eigh(moved @ moved.T)
        kept = np.maximum(1.0 - step * LAMBDA / np.sqrt(np.maximum(squares, 1e-12)), 0.0)
        new = (left * kept) @ (left.T @ moved)
        z, ahead = new, new + i / (i + 3.0) * (new - z)
    e, sums = errors(z)
    e = e * min(1.0, LAMBDA / np.linalg.norm(sums, 2))
    return y @ e - 0.5 * e @ e


def test_cost_is_within_one_percent_of_the_lowest(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    rows = jobs.train_hybrid_model(spark, root, scratch).collect()
    ratings = jobs.clean_ratings(spark, root).collect()
    genres_of = collections.defaultdict(set)
    for r in tables.movies(spark, root).collect():
        genres_of[r.movie_id] |= {g for g in (r.genres or "").split("|") if g not in ("", "(no genres listed)")}
    assert {int(r.id) for r in rows if r.side == "user"} == {r.user_id for r in ratings}
    assert {int(r.id) for r in rows if r.side == "movie"} == {r.movie_id for r in ratings} | set(genres_of)
    assert {r.id for r in rows if r.side == "genre"} == set().union(*genres_of.values())
    assert len({(r.side, r.id) for r in rows}) == len(rows)
    found, y = cost(ratings, genres_of, rows)
    column = {name: i for i, name in enumerate(r.id for r in rows if r.side in ("movie", "genre"))}
    shares = np.eye(sum(r.side == "movie" for r in rows), len(column))
    for r in rows:
        for genre in genres_of[int(r.id)] if r.side == "movie" else ():
            shares[column[r.id], column[genre]] = 1 / len(genres_of[int(r.id)])
    user = {u: i for i, u in enumerate({r.user_id for r in ratings})}
    lowest = lowest_cost(np.array([column[str(r.movie_id)] for r in ratings]), np.array([user[r.user_id] for r in ratings]),
                         y, shares)
    assert lowest <= found <= 1.01 * lowest
    saved = load_model(spark, glob.glob(f"{scratch}/model/attempt=*")[0])
    assert saved.users.count() + saved.movies.count() == sum(r.side != "genre" for r in rows)
