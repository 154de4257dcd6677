"""Text corpus preparation for language models: deduplication, filtering, scanning and packing."""

import sys

from pyspark import cloudpickle

# Serialize functions by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
