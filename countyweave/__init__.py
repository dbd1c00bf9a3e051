"""Spark jobs that join county health, housing cost and homelessness data into one warehouse."""

import sys

from pyspark import cloudpickle

from countyweave.settings import Settings

# Pickle the helpers that run in Python workers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Settings"]
