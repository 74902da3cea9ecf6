"""Prepare text corpora for language model training: cleaning, deduplication, mixing, packing and search.

Nothing else in the library imports this subpackage. Its task code is pickled by value, so executors need
`numpy`, `pyarrow`, `xxhash` and `tiktoken` installed, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
