"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame with a `text` column and an integer `doc_id`. Operators that add columns
overwrite existing columns of the same name and pass all others through.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
