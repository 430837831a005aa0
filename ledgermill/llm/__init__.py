"""Operators that prepare text, web pages, chats and embeddings as training data for language models.

Nothing else in the library imports this package. Its README.md describes the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need numpy, pyarrow and xxhash installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
