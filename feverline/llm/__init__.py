"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its NumPy kernels are pickled by value and shipped with the tasks
that use them, so executors need only NumPy, PyArrow, tokenizers, xxhash and zstandard.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
