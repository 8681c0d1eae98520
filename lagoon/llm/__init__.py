"""Operators for preparing language-model training data.

Functions of this package travel to the executors with the tasks that call
them, so executors need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
