"""Built-in reports and jobs. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Where a result can be expressed in SQL, a `*_SQL` constant next to the function holds the equivalent DuckDB query over
views named after the tables. The tests compare each function's output with that query. Jobs that write files use a
new subdirectory of the cluster's shared directory.
"""
