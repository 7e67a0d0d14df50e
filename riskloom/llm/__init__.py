"""Operators that turn a web crawl into training data for language models.

Each operator either adds output columns or returns a separate DataFrame. An input column with the
same name as an output column is overwritten; all other columns are unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
