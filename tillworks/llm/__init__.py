"""Operators that prepare a text corpus for training language models.

They take DataFrames with a ``bigint`` column ``doc_id`` and a ``string`` column ``text``.
Nothing else in the library depends on this package. See README.md in this directory for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
