"""Corpus preprocessing for language models: filtering, deduplication, tokenization and packing.

Text operators take a DataFrame with ``doc_id`` and ``text`` columns; see ``documents`` for their
shared conventions. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
