"""Preparation of text corpora for training language models.

Documents, web pages and conversations in, cleaned and packed training data
out. Each operator is a function from DataFrames to a DataFrame; ``jobs``
holds the named jobs that apply them to whole stored tables. The functions
that run on executors travel there by value, so executors need the Python
libraries they use but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
