"""Preparing text corpora, web archives and embeddings for model training.

Every operator takes and returns DataFrames and runs as ordinary Spark jobs.
Functions that run on Python workers are shipped by value, so workers need
numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
