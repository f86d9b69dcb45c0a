"""Operators that prepare web-scale text corpora for language-model training.

Functions that run inside tasks are shipped to the executors by value, so a
cluster needs the third-party libraries on its nodes but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
