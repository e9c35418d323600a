"""Ready-to-run queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write data use a new location in the shared scratch directory and return the output
read back from it. To persist these results, use the classes in `jobs` and `streaming` with your
own location. Each `*_sql` module provides the equivalent DuckDB SQL as a reference for the tests.
"""
