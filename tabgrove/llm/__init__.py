"""Operators for preparing training data from a text corpus: filtering, deduplication, mixing, tokenization and packing.

Input DataFrames need an integer `doc_id` and a `text` column; some operators also need `lang` and `source`. Null text
is treated as empty, and empty input produces empty output. Report operators return the ID plus their computed columns
and ignore all others. Filter operators return exactly the input columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
