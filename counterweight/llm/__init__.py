"""Operators that turn a large text corpus into training data for language models.

A documents DataFrame has a ``doc_id`` (integer) and a ``text`` column. Every operator treats null
text as an empty string and reports no findings for empty input. Other columns are never read; an
operator that adds columns to its input overwrites existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
