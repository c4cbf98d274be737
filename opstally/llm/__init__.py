"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, they process the full text, treat null text as empty, preserve duplicate rows, return an
empty result for empty input, and pass other columns through. An output column overwrites any input
column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
