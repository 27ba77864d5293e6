"""PySpark sales, stock and catalog jobs for a retail chain.

Use :mod:`tallyhouse.plans` to run a job on a directory of tables, or
:mod:`tallyhouse.operators` to transform your own DataFrames.
"""

__version__ = "0.1.0"
