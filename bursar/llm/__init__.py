"""Operators that prepare text for training language models.

Nothing else in the library depends on this package. ``jobs`` applies each operator to a directory
of tables; the operators themselves take and return DataFrames.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
