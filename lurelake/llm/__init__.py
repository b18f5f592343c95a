"""Operators that turn crawled text, pages and embeddings into training data for language models."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their job, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
