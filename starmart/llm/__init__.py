"""Preparing text corpora for training language models, at the scale of a cluster.

Each module is one operator from DataFrames to DataFrames; ``queries`` applies them to a folder
of tables.  Some operators run Python over Arrow batches inside Spark tasks.  That code is
shipped with the task itself, so Python workers need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
