"""Preparation of training data for language models: cleaning, deduplication,
mixing, sharding, packing, chat formatting and exact vector search."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so that executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
