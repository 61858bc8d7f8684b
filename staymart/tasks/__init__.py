"""Python functions that run on Arrow batches inside Spark tasks.

They import nothing else from the library and are pickled by value, so executors need only NumPy and
PyArrow, not an installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
