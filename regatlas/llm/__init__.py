"""Operators that prepare a text corpus for training language models.

Each module provides one operator for your own DataFrames; `queries` applies them to a folder of tables.
All operators handle edge cases the same way. Null text is treated as empty, invalid UTF-8 is decoded as U+FFFD,
and text is never truncated. Empty input gives an empty result. Other columns pass through, except that a result
column overwrites an input column of the same name. Each operator documents how it handles null ids and ties.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
