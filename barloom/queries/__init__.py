"""Built-in queries. Each takes a SparkSession and a folder of Parquet tables, and returns a DataFrame.

The ``sql`` folder has single-node DuckDB SQL reference implementations for most of them. The
tests compare the results of both implementations.
"""
