"""Load, wrangle, profile and model large tables with PySpark.

``sources`` reads and writes tables, ``operators``, ``features`` and ``models`` work on any
DataFrame, and ``plans`` and ``streaming`` combine them into built-in jobs.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few NumPy helpers used in tasks are serialized with the task and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
