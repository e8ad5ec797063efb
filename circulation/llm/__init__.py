"""Preparing text corpora for language-model training: de-duplication, filtering, masking, mixing, encoding.

Functions of this package that run in Python workers travel there by value,
so the workers need numpy and pyarrow but no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
