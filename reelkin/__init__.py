"""Item-to-item film recommendations on Spark."""

import sys

from pyspark import cloudpickle

from reelkin.kernels.metrics import Metric, custom_metric
from reelkin.model import EmptyModelError, NoMatchError, Recommendations, Recommender
from reelkin.settings import COSINE_PRESET, EUCLIDEAN_PRESET, ModelSettings
from reelkin.sources.csv_files import read_movies, read_ratings
from reelkin.sources.stored import read_published

__all__ = [
    "COSINE_PRESET",
    "EUCLIDEAN_PRESET",
    "EmptyModelError",
    "Metric",
    "ModelSettings",
    "NoMatchError",
    "Recommendations",
    "Recommender",
    "custom_metric",
    "read_movies",
    "read_published",
    "read_ratings",
]

# Pickle by value so that tasks ship the functions they run and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
