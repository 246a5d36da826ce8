"""Relational operators over point tables: the distance join and everything built on it.

Tasks carry this package's functions with them, so executors need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
