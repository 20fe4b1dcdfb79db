"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator that takes DataFrames and returns DataFrames;
``queries`` applies them to a folder of tables.  Functions of this package that
run in Python on the executors are shipped with their tasks, so executors need
the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
