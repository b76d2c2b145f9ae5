"""Corpus preparation for language-model training, as Spark jobs.

Deduplication (exact, near, by line and by passage), language and quality
classification, tokenization, packing, chat rendering and exact vector search. Each
module holds one operator and the query that applies it to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
