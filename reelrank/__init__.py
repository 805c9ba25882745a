"""reelrank: a Spark-native engine for explicit movie-ratings recommendation.

Every operator is a function from DataFrames to a DataFrame, so jobs compose
with ``DataFrame.transform`` and Catalyst plans them as one query.  The
packages are:

* ``reelrank.sources``   readers and writers (CSV, TSV, Latin-1, Parquet, models)
* ``reelrank.functions`` column expressions (title cleaning, genres, hashing, vectors)
* ``reelrank.operators`` table operators (cleaning, subsetting, statistics,
  ranking, recommendation, factorisation, evaluation, identity, posters)
* ``reelrank.plans``     end-to-end batch jobs and named queries over a table folder
* ``reelrank.streaming`` Structured Streaming ingest and serving
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside tasks (blocked scoring, training
# steps, streaming state) are shipped by value, so executors need not have
# the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
