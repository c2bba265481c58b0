"""Preparation of language-model training data: filters, deduplication, scoring and packing of text."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the job, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
