"""Operators that turn a raw text corpus into training data for language models.

Document operators take a DataFrame with ``doc_id`` (long) and ``text`` columns. Words are delimited
by ASCII whitespace, and a null text has no words. When an operator passes input columns through, a
result column overwrites any input column of the same name. Every operator processes whole texts,
regardless of length, and returns no rows for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
