"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface, and a thin job that applies it
to a folder of tables. Functions that run inside tasks are pickled by value, so
executors need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
