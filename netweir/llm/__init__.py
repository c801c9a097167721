"""LLM training data preparation: filtering, deduplication, search, formatting and tokenization.

Operators that add columns preserve all rows and all other columns. Output columns overwrite input columns of the same
name; no other column names are reserved.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors only need its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
