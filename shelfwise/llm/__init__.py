"""Preparing text corpora for training language models.

Task functions of this package travel to executors by value, so executors need
only PySpark, numpy and pyarrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
