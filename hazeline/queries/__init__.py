"""Jobs exposed as `(spark, data_dir)` functions that read a snapshot folder and return a DataFrame.

Snapshots are read-only. Jobs that write use a new workspace under the session's
`spark.checkpoint.dir` and return the results read back from it.

Each module has a companion `_sql` module with equivalent DuckDB SQL queries for the tests.
"""
