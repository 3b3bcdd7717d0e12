"""cinefactor: collaborative-filtering analytics for movie ratings on Apache Spark.

Loads and profiles rating histories, splits them reproducibly, fits and tunes
ALS factor models with Spark ML, scores and evaluates stored models, and
produces ranked, genre-aware lists of unseen movies for any set of users.
Ingest jobs parse landed text files in batch or as Structured Streaming
queries. Every job is a DataFrame plan; see README.md for the job list.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python workers (pandas UDFs and their helpers) are
# shipped by value, so executors need numpy, pandas and pyarrow but not this
# package itself.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
