"""Technical indicators and per-instrument up/down classifiers on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so the NumPy routines used in tasks are serialized with the job.
# Executors need NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
