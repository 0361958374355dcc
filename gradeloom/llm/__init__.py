"""Operators that prepare web text as training data for language models.

Nothing else in the library depends on this package. :mod:`gradeloom.llm.queries` applies the
operators to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
