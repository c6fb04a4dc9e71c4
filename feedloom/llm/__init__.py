"""Prepare text corpora for language model training: filtering, deduplication, archives, tokenization and packing.

Every operator takes and returns DataFrames. Operators that add columns overwrite existing columns
of the same name and preserve all others. `jobs` applies each operator to its input table.
"""

import sys

from pyspark import cloudpickle

# Pickle Python worker code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
