"""Prepare text corpora for language model training.

Operators take *documents*: rows with an integer ``doc_id`` and a ``text``. Unless documented
otherwise, they preserve all input rows and columns and add their own columns, overwriting any with
the same name. Duplicate rows are preserved, null text is treated as empty, and empty input gives
empty output. Each text is processed in full, so task memory must be tens of times the size of the
longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
