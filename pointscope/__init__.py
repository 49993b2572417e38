"""Outlier detection and clustering for large tables of 2-D points, on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
