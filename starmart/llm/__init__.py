"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames with the columns `doc_id` and `text`, and share these conventions:

- Null text is treated as empty, and texts are never truncated.
- A null `doc_id` is a valid id and sorts last.
- Reports return one row per input row, including duplicates.
- Extra columns never affect results, regardless of name. Reports ignore them; filters keep them.
- Empty input returns an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

from starmart import errors

# Pickle this package and its exceptions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
