"""Operators that prepare text corpora for language-model training.

Functions that run in Python workers are shipped to them by value, so executors need the
libraries used here but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
