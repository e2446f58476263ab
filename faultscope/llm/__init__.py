"""Operators that prepare training text: extraction, deduplication, filtering, mixing, counting and search.

Functions of this package that run in Python workers are shipped by value, so
executors need only NumPy and pandas, not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
