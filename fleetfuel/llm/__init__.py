"""Operators that prepare a text corpus for training language models.

This subpackage uses the library's general helpers, but nothing else in the library depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
