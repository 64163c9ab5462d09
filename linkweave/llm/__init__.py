"""Operators that turn a raw text corpus into training data for language models.

Documents are rows ``(doc_id, text, ...)`` with integer ids. Each operator reads only its documented
columns, so other columns may have any name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
