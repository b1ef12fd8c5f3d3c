"""Operators that prepare a text corpus and its embeddings for training a language model.

Documents have the columns `doc_id` and `text`, plus `lang` and `source` where an operator needs them.
Embeddings have the columns `vec_id` and `embedding`. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
