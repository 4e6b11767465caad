"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this package. Its code is pickled by value and sent with each job, so
executors need NumPy, pandas and PyArrow but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
