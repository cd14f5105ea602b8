"""Preparing text and embeddings for language-model training.

Functions that run in Python workers are shipped by value, so the package need not be
installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
