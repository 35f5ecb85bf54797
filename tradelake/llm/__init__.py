"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions and document any additional edge cases:

- Documents have a ``doc_id`` and a ``text``. Null text is treated as empty, and texts are never truncated on read.
- Every input row is a separate document, even if its id is null or the row is an exact duplicate.
- When input columns are passed through, an output column overwrites any input column of the same name.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
"""

from pyspark import cloudpickle

import tradelake

# Pickle the package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(tradelake)
