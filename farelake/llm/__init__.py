"""Operators that turn a raw text corpus into training data. See README.md in this directory for usage.

Nothing else in the library imports this package, so its extra dependencies are optional.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
