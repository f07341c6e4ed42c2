"""Operators that turn a raw text corpus into training data.

All operators follow these conventions:

* A document is identified by ``doc_id`` and ``text``. Rows that match on both are duplicates of one
  document and get the same result. Null ids are valid and sort first.
* An operator reads only the columns it specifies, so other columns may have any name.
* Texts, lines and shingle sets are identified by 128-bit digests; single words and shingles by 64-bit hashes.
* Intermediate results are stored under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
