"""Operators that turn a raw corpus into training data for a language model.

Each module implements one DataFrame-to-DataFrame operator, and :mod:`tallyhouse.llm.jobs` applies
them to a directory of tables. Nothing else in the library imports this package.

Unless documented otherwise, operators handle edge cases as follows:

* Null text is treated as empty, and long text is never truncated.
* Rows with a null id are ignored, and rows that share an id count as one.
* Columns that the operator does not read are ignored, regardless of their names.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need dependencies such as numpy and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
