"""Collect, enrich, index and search streams of articles with PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so the
# package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
