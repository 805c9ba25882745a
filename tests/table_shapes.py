"""Schemas of the small tables the tests build."""

RATINGS = "user_id long, movie_id long, rating double, timestamp long"
MOVIES = "movie_id long, title string, genres string"
