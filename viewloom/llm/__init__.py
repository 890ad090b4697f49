"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames, and a
thin function of (spark, data folder) that applies it to a whole stored table.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors need numpy,
# pyarrow and the other dependencies, but no installed copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
