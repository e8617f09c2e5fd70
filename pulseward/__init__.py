"""Bedside monitoring on Spark: turns raw device data into scores, alerts and ward dashboards."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package's few Arrow UDFs by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
