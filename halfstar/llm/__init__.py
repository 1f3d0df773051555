"""Operators that turn a text corpus into training data for language models.

Input documents need ``doc_id`` and ``text`` columns, plus ``lang`` or ``source`` where documented.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
