"""Operators that turn a raw text corpus into training data for a language model.

They take DataFrames of documents with an integer ``doc_id`` and a ``text``, and share these rules:

- Null text is treated as an empty string, invalid UTF-8 is replaced with U+FFFD, and text is never
  truncated.
- IDs may be null or duplicated. Reports return one row per input row.
- Reports select only the columns they need and return their own schema, so other input columns
  cannot cause name collisions. Filters return the input columns unchanged.
- Empty input produces an empty result with the same schema as any other result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
