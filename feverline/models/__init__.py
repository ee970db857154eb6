"""Boosted regression trees for weekly case counts.

Both training modes produce a ``TreeModel``: ``per_series`` fits each series independently, and
``pooled`` fits one model to all series with MLlib.
"""

import sys

from pyspark import cloudpickle

# Pickle the boosting and scoring code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
