"""Operators that turn a raw corpus into training data for language models.

`queries` applies each of them to a folder of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
