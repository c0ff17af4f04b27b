"""Prepare a text corpus for language model training: identify, extract, deduplicate, score, shard and pack.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Operators that return one row per input row preserve the input columns and add their own. An input column is
  overwritten only if it has the same name as an added column.
- Intermediate results are written as Parquet to the session's checkpoint directory, so losing an executor only
  requires rerunning its tasks.
- Results do not depend on input order or partitioning.
- Words, lines and texts are compared by 64-bit hash unless an operator documents otherwise.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
