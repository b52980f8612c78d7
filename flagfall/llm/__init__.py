"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and returns one. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Ship task code with each job, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
