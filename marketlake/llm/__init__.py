"""Text corpus preparation for LLM training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Nothing else in the
library depends on this package. Its task code is pickled by value and shipped with each job, so
executors only need its third-party dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
