"""Predefined queries over a directory of landing tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write data use their own scratch store and never modify `data_dir`. Each query module has a matching
`_sql` module with reference implementations in DuckDB SQL, which the tests use to compare results.
"""
