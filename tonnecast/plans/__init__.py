"""Assembled jobs.

Each public ``*(spark, data_dir)`` function reads the input tables from
``data_dir`` and returns the job's result as a DataFrame. Where a job's
result can be stated in SQL, the module also holds that statement as a
constant (DuckDB dialect, over views named like the input tables); the tests
compare the Spark job with it.
"""
