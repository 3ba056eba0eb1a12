"""Prepare a text corpus for language-model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, null text is
treated as empty, each input row produces one output row even if its ID is null or duplicated, other columns
are ignored regardless of name, and empty input returns an empty result with the usual schema.

Code that runs inside tasks is pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
