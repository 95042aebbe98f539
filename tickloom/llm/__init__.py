"""Text corpus preparation for language model training: cleaning, scoring, deduplication, mixing and tokenisation.

Operators take and return DataFrames. Those that add columns preserve all input rows and columns, but overwrite input
columns that share a name with an output. Intermediate results are written to the shared `spark.checkpoint.dir`.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
