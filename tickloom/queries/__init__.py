"""Built-in queries over a directory of captured market data, each a function of `(spark, data_dir)`.

Queries that write tables or run streams use a new directory under `spark.checkpoint.dir` and return the output
read back from it. For queries that can be expressed in SQL, `sql/` holds the equivalent DuckDB statement.
"""
