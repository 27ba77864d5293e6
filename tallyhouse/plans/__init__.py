"""Predefined jobs, grouped by domain. Each reads a directory of tables and returns a DataFrame.

Report jobs are called as ``job(spark, data_dir)``; ``data_dir`` may also be another job's output.

Jobs that write tables are called as ``job(spark, data_dir, out_dir)``. They never modify their
inputs: they publish to the warehouse in ``out_dir``, or to a new one in the shared directory if it
is omitted. Each call operates on the current table state and processes each input row only once.

``sql/<job>.sql`` is the DuckDB reference query for a job's output with its default arguments. The
tests compare each job against that query.
"""
