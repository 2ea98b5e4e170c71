"""Operators that turn a web crawl into training data for language models.

Each takes and returns DataFrames. ``queries`` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# This package runs inside Python workers. Pickle it by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
