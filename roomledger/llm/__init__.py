"""Preparation of language-model training data: filters, deduplication, mixing, shards, archives."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job that uses them,
# so worker machines need numpy and pandas but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
