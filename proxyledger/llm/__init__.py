"""Prepare a text corpus for training a language model: filter, deduplicate, count, archive, mix and shard it.

Nothing else in the library depends on this subpackage. See `README.md` in this directory for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
