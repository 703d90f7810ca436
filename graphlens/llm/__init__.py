"""Preparing text corpora for language-model training: filtering, deduplication, tokenising, packing."""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside tasks are sent along with them, so
# executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
