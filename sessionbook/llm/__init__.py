"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame with ``doc_id`` and ``text``. Unless its docstring says otherwise, an operator
preserves all input rows and columns and adds its output columns, replacing any of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
