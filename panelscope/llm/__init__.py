"""Operators that turn a document corpus into training data.

Each module holds one operator taking and returning DataFrames. ``jobs`` runs
each over the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of these modules travel to the executors whole, so the package
# need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
