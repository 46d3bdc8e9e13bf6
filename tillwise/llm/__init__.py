"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Extra columns
may have any name: reports omit them, and operators that return documents pass them through
unchanged. Unless documented otherwise, an operator returns one row per input row, including
duplicate rows and rows with null ids, and processes each text without truncation.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
