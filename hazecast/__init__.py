"""Prepare, forecast and evaluate air-sensor time series with Spark, all cities in one job."""

import sys

from pyspark import cloudpickle

from hazecast.settings import DatasetSettings, TrainingSettings

__all__ = ["DatasetSettings", "TrainingSettings"]

# Pickle this package by value so that executor-side helpers are serialized with each task.
# Executors then need only NumPy and PyArrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
