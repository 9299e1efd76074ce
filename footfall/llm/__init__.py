"""Text preprocessing for LLM training: filtering, deduplication, scoring, mixing and packing.

Every operator takes documents with ``doc_id`` and ``text`` columns. Other columns, regardless of
name, are ignored or passed through unchanged. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
