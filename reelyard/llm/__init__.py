"""Operators that turn a raw text corpus into training data for language models.

Each operator reads only the columns it names, usually `doc_id` and `text`, so extra input columns
cannot collide with its own. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
