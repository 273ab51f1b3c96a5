"""Features, forecasts and explanations for networks of monitoring stations, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the few NumPy helpers that tasks call by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
