"""Turn raw documents into training data for language models.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`. Both are nullable,
and IDs need not be unique. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
