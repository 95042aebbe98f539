"""Forecasting models, fitted to every series in a table in parallel.

Spark indexes, scales and splits the series, partitions them into blocks of bounded size, distributes the blocks across
the cluster and converts predictions back to dated prices. NumPy handles only the per-block computation.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
