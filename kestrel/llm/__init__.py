"""Operators that prepare documents, pages and conversations as language-model training data."""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry the code of this package with them, so it need not be
# installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
