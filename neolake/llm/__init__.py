"""Operators that turn a raw text corpus into training data: extraction, filtering, deduplication, mixing and sharding.

Nothing else in the library depends on this package. Its task code is pickled by value, so executors need NumPy,
PyArrow, xxhash and zstandard installed, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
