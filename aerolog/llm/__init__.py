"""Preparation of training text: cleaning, deduplication, mixing, packing and search.

Each module holds one operation, with its definitions in the docstring, and ends
with a whole job over the tables that takes ``(spark, tables_dir)``. Functions
that run in Python workers are shipped with each job by value, so executors need numpy,
pyarrow and the libraries a module names, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
