"""Prepare text for training language models: extract, filter, deduplicate, tokenize and pack.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Those that evaluate or
rewrite documents preserve all other columns; output columns replace input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
