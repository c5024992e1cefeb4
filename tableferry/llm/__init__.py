"""Operators that turn a text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Operators named ``with_*`` keep every input
row and add their output columns, overwriting existing columns of the same name. All other columns
pass through unchanged. Empty input produces an empty result with the usual schema.

Intermediate results are written to ``spark.checkpoint.dir``, so jobs tolerate executor loss.
Tasks process rows in sub-batches, so their memory usage grows only with the longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
