"""Operators that prepare text for training language models.

Nothing else in the library imports this package. ``kernels`` contains the NumPy code that runs
inside tasks; the other modules control how Spark partitions and shuffles the data.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
