"""Quiremill turns large collections of documents into page-level tables with Spark."""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
