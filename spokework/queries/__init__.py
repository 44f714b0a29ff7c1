"""Predefined queries: each takes a SparkSession and a data directory and returns a DataFrame.

Queries that store or publish data write to a new directory under `spark.checkpoint.dir`; use
`spokework.plans` and `spokework.streaming` directly to store tables in a custom location.

Where a query can be expressed in SQL, an adjacent constant named after it holds reference SQL for
DuckDB over the same tables. That SQL favors the simplest approach, and the tests compare the two.
"""
