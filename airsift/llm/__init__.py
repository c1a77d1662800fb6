"""Preparing text corpora for language-model training: quality, extraction, duplicates, mixing, packing.

Each module holds one operator: functions from DataFrame to DataFrame with their own parameters,
and a query over a tables folder that applies the operator with its production settings.

The functions that run in Python workers travel with each job, so executors need the libraries that they use but
not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
