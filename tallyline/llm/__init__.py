"""Operators that prepare a text corpus and its embeddings for training a language model."""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value, so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
