"""A PySpark stock-price warehouse that builds daily summaries and a data mart from minute bars."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few helpers used in Python tasks are serialized with the task and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
