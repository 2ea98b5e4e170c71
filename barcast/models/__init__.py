"""Distributed training, inference and persistence for forecasting models."""

import sys

from pyspark import cloudpickle

# This package runs in Python workers. Pickle it by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
