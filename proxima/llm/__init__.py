"""Operators for preparing text corpora: deduplication, filtering, mixing, sharding, archives and
token files.

Tasks carry this package's functions with them, so executors need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
