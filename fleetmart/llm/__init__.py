"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame of documents with `doc_id` and `text`. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Null ids are treated like any other id, and ids need not be unique.
- Reports have one row per input row. Rows with the same id and text get the same result.
- Extra columns never affect the result, regardless of their names. Filters pass them through unchanged.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
