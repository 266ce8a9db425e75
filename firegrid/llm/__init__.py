"""Operators that prepare text corpora for training language models.

Functions of this subpackage that run inside Spark's Python workers are sent along with
the tasks, so the executors need Python's numpy and pandas but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
