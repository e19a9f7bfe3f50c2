"""Operators that prepare a text corpus for training language models. The rest of shardshift does not depend on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
