"""Text corpus preprocessing for language model training.

Documents are rows with `doc_id` and `text` columns. Words are delimited by ASCII whitespace (space
and the control characters from tab to carriage return). Each operator's docstring describes how it
handles nulls, empty text, duplicate rows and extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
