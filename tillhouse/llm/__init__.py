"""Text preprocessing for language model training: filtering, deduplication, scoring and packing.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Code that runs in
tasks is pickled by value, so executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
