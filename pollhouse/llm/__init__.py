"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and encoding.

Operators read only the columns listed in their docstrings, so extra input columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
