"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Each operator documents how it
handles nulls, empty texts, ties and duplicate rows. Other columns are never read; a column added
by an operator overwrites any existing column of the same name. Empty input produces an empty
result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship it with tasks, so executors do not need Kerbside installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
