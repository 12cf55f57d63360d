"""Prepare text corpora for language model training.

Documents are rows with an integer ``doc_id`` and a ``text``. Null text is treated as empty, texts are never
truncated, and empty input produces empty output. Reporting operators ignore any extra columns; filtering
operators pass them through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
