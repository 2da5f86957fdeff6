"""Predefined queries over a video service's tables.

Each query takes a SparkSession and a data directory and returns a DataFrame. Intermediate tables
are written to a new directory under `spark.checkpoint.dir`; call the jobs in `plans` and
`streaming` to write them to a custom path. Each module has a `<module>_sql` counterpart with
equivalent DuckDB SQL, and the tests compare their results.
"""
