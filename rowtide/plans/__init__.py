"""Job definitions. Each job reads input tables, composes operators, writes any output tables and returns a DataFrame.

Every job is a function of `(spark, data_dir)` with optional settings. Jobs that write tables take an `output` folder
and resume from the existing tables when rerun with the same folder. If `output` is omitted, they write to a new folder
under `spark.checkpoint.dir`. Inputs are never modified.

The `sql` folder contains plain DuckDB reference queries that the tests compare job results against.
"""
