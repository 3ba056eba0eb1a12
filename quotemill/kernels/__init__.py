"""Small NumPy and Arrow helpers that run inside Spark tasks, on one file, ticker or tile at a time.

They are pickled by value with each task, so executors need NumPy and PyArrow installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
